"""Turn raw documents into packed training sequences, in five stages.

1. ``language``: documents whose language cannot be told go.
2. ``exact_copies``: of equal texts, one stays.
3. ``near_duplicates``: of texts that share four fifths of their five-word runs, one stays.
4. ``personal_data``: personal data is masked.
5. ``packing``: the remaining documents become sequences of 2048 tokens.

A stage takes (session, documents, folder of tables) and returns a DataFrame. All but the
last return the columns of the documents. Each result is written as Parquet under the
session's shared folder and read again by the next stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import exact_dedup, jaccard_join, language_id, packing, pii
from lodestar.llm.queries import tokenizer_file
from lodestar.workspace import materialize, table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is told with confidence; texts that are null or without letters go."""
    model = language_id.fit_language_model(docs)
    return language_id.identify_language(docs, model).where("lang_accepted").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose texts are equal up to white space: that with the smallest id."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates: that with the smallest id."""
    return jaccard_join.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and the length of the text brought up to date."""
    masked = pii.mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as pieces of training sequences, token ids included."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    result = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        result = materialize(stage(spark, result, tables_dir), f"corpus-{name}")
    return result
