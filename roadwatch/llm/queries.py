"""The corpus operators over a folder of tables, one function per result.

Each function takes a Spark session and the folder that holds
``documents.parquet`` and the tables beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import decontamination, mixing, ngram_model, packing, personal_data, quality, secret_scan, simhash, token_store, whitening
from roadwatch.llm.scratch import shared_path
from roadwatch.llm.tokens import default_tokenizer


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document also occurs in benchmark items."""
    documents = read_table(spark, tables_dir, "documents")
    hits = decontamination.benchmark_hits(documents, read_table(spark, tables_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence and the place in it of every piece of every document."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files and read back a digest of each document."""
    folder = shared_path(spark, "tokens")
    files = token_store.write_tokens(read_table(spark, tables_dir, "documents"), folder, default_tokenizer())
    return token_store.stored_documents(files, folder).select("doc_id", "start", "n_tokens", "ids_crc32")


def _held_out(parts: int):
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 0


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learnt from four fifths of the labelled ones."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = quality.fit_quality_model(documents, labels.where(~_held_out(5)))
    return quality.score_quality(documents, model).select(
        "doc_id",
        _held_out(5).alias("held_out"),
        "score",
        (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted"),
    )


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_report(found: DataFrame, kinds: tuple[str, ...], base: Column) -> DataFrame:
    """Numbers of base spans of each kind, a digest of the base spans, and all spans."""
    counts = [F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials and keys in every document."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))
    kinds = ("assign", "access", "hex")
    return _span_report(found, kinds, F.filter("spans", lambda s: s["kind"].isin(*kinds)))


def personal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses, payment cards and phone numbers in every document."""
    documents = read_table(spark, tables_dir, "documents")
    found = personal_data.find_personal_data(documents, personal_data.fit_tagger(documents))
    return _span_report(found, personal_data.KINDS, F.col("base"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document by a model learnt from nine tenths of them."""
    documents = read_table(spark, tables_dir, "documents")
    model = ngram_model.train(documents.where(~_held_out(10)))
    return ngram_model.score_texts(documents, model).select(
        "doc_id",
        _held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a training mix takes of every document, in the order in which they are first used."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.where("round = 0").select("doc_id", "size", "source_size", "target", "taken", "position")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight strongest whitened components of every embedding, in fixed point with an offset as unsigned stores hold it."""
    vectors = whitening.fixed_point(read_table(spark, tables_dir, "embeddings"), scale=1024, offset=100_000)
    fitted = whitening.fit_whitening(vectors)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not fitted:
        return spark.createDataFrame([], columns)
    explained = F.array(*map(F.lit, fitted.explained)).cast("array<double>")
    rows = whitening.whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.vectors).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get(explained, "at").alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
