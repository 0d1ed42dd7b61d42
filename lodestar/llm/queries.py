"""Each text operator applied to its whole table.

Every function takes the session and a folder of Parquet tables and returns a DataFrame.
The tokenizer files are looked up in the folder named by the environment variable
TOKENIZER_DIR.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import (
    collocations,
    exact_dedup,
    hamming_search,
    jaccard_join,
    language_id,
    line_dedup,
    metric_join,
    packing,
    pii,
    quality,
    subwords,
    toxicity,
)
from lodestar.workspace import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _in_fold(folds: int, fold: int) -> Column:
    """Whether a document is in the given fold; one without an id is in none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected toxicity of every document: severity from 0 to 2, likeliest grade, and whether to act on it."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.fit_severity_model(docs, _table(spark, tables_dir, "labels"), "toxic", binary=True)
    scored = docs.select("doc_id", toxicity.severity(docs, model).alias("severity"))
    return scored.select(
        "doc_id",
        F.col("severity.expected").alias("expected_severity"),
        F.col("severity.grade").alias("grade"),
        (F.col("severity.expected") >= 0.25).alias("toxic"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", _in_fold(4, 2))
    learned = docs.where(~F.col("held_out") & F.col("doc_id").isNotNull())
    model = language_id.fit_language_model(learned.select("doc_id", "text", "lang"))
    found = language_id.identify_language(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of 2048-token training sequences, with a checksum of each piece's ids."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the class of near duplicates it is in, and its number of links."""
    return jaccard_join.near_duplicate_classes(_table(spark, tables_dir, "documents"))


def document_subwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    vocabulary = subwords.read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return subwords.encode(_table(spark, tables_dir, "documents"), vocabulary)


def pages_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of every web page without the lines that are usual on its site."""
    cleaned = line_dedup.drop_boilerplate(_table(spark, tables_dir, "pages"))
    return cleaned.select("page_id", "url", "clean_text", "lines_kept", "lines_dropped")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    found = pii.find_personal_data(_table(spark, tables_dir, "documents"))

    def of_kind(kind: pii.Kind) -> Column:
        return F.filter("pii", lambda s: s["kind"] == kind.name)

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind.name}") for kind in pii.KINDS],
        F.sha2(places(F.concat(*[of_kind(kind) for kind in pii.BASE_KINDS])), 256).alias("base_sha256"),
        places(F.col("pii")).alias("spans"),
        F.array_max(F.transform("pii", lambda s: s["score"])).alias("highest_score"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors, by the signs of their components, of every twentieth vector."""
    codes = _table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), hamming_search.sign_code(F.col("embedding")).alias("code")
    )
    return hamming_search.nearest_codes(codes, codes.where("id % 20 = 0"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    return exact_dedup.find_copies(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(~_in_fold(3, 1))
    model = quality.fit_quality_model(docs, labels)
    return docs.select("doc_id", _in_fold(3, 1).alias("held_out"), quality.quality_score(docs, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every vector the number of others with a cosine of 0.9 or more, and the smallest id that such links lead to."""
    return metric_join.link_similar_vectors(_table(spark, tables_dir, "embeddings"))


def strongest_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in each language of the documents."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))
