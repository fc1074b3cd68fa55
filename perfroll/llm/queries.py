"""Jobs over the landed tables; each applies one operator to a whole table.

``data_dir`` holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perfroll.llm import alignment, archive, contamination, language, lines, markov, mixing, repetitions, secrets, simhash, toxicity, vectors
from perfroll.llm.work import written


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fold(parts: int) -> Column:
    """Which of ``parts`` folds a document is in, by its doc_id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def digest(names: Column) -> Column:
    return F.sha2(F.array_join(names, ","), 256)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three folds of four."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = language.identify(docs, fold(4) != 2)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def text_form(text: str = "text") -> Column:
    """The top of the mixture's tree: rows of cells, or running text."""
    return F.when(F.col(text).contains(" | "), "tables").otherwise("prose")


#: The mixture asks for nine tokens of prose to one of tables, and twice as much English as any other language.
MIXTURE = {("prose",): 9.0, ("prose", "en"): 2.0, ("tables", "en"): 2.0}


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a mixture by text form, language and source takes, and in which epochs."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    levels = {"form": text_form(), "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix(docs, levels, MIXTURE).select("doc_id", "epoch", text_form().alias("form"), "lang", "source")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a hidden Markov model learnt from six folds of seven."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = markov.score_texts(docs, fold(7) != 2)
    return scored.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.95 or more."""
    found = vectors.near_vectors(read(spark, data_dir, "embeddings"), least=0.95)
    return found.select(F.col("key").alias("vec_id"), "n_links", F.col("component").alias("component_id"), F.col("key").eqNullSafe(F.col("component")).alias("kept"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secrets.find_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))
    plain = F.filter("secrets", lambda s: s["kind"].isin(*secrets.PATTERNS))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    def places(spans: Column | str) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secrets.PATTERNS),
        digest(places(plain)).alias("base_sha256"),
        F.array_join(places("secrets"), ",").alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and benchmark items that every document shares with the benchmark, by windows of 13 words."""
    found = contamination.find_passages(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("passages", lambda p: p["item"].cast("string"))))
    return found.select(
        "given.doc_id",
        "n_words",
        contamination.words_in_passages().alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        digest(items).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a web archive of all pages holds, as read back from it; revisits tell of the payload they refer to."""
    records = archive.read_records(archive.write_archive(read(spark, data_dir, "pages")))
    stored = F.col("record_type") == "response"
    held = written(
        records.select(
            F.col("id").alias("page_id"),
            F.when(stored, F.octet_length("payload").cast("bigint")).alias("own_bytes"),
            F.when(stored, F.sha1("payload")).alias("own_digest"),
            F.col("fields")["warc-type"].alias("record_type"),
            "refers_to",
        ),
        "archived-pages",
    )
    referred = held.select("refers_to").distinct().join(held.select(F.col("page_id").alias("refers_to"), F.struct("own_bytes", "own_digest").alias("other")), "refers_to")
    referred = referred.groupBy("refers_to").agg(F.max("other").alias("other"))
    return held.join(referred, "refers_to", "left").select(
        "page_id",
        F.coalesce("own_bytes", "other.own_bytes").alias("payload_bytes"),
        F.coalesce("own_digest", "other.own_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of 50 words or more that an earlier one has, and how many lines went."""
    return lines.drop_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicate_groups(read(spark, data_dir, "documents"), shingle_words=3, radius=3)
    return found.select(
        F.col("key").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learnt from the labels of two folds of three."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs.where(fold(3) != 1), read(spark, data_dir, "labels").where(fold(3) != 1))
    found = toxicity.score_texts(docs, model)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Number, longest one and digests of the periodic runs of every text, and of what is left without their repeats."""
    found = repetitions.collapse_runs(docs.select("doc_id", "text"), collapsed="text")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length"),
        (-F.col("longest.col3")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.col3")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies correspond in every document, by how often they do so in all."""
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = alignment.align_texts(read(spark, data_dir, "documents").select("doc_id", "text"), groups=groups)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
