"""From raw documents to training tokens: filter by language, deduplicate, decontaminate and encode.

Each stage takes a session, the previous stage's output, and the data folder. All but the last preserve their
input columns, regardless of name. Empty input produces empty output.
"""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import get, length, lit

from playledger.llm import bpe, decontamination, language, line_dedup, simhash
from playledger.llm.corpus import read
from playledger.sources.folders import Folder
from playledger.sources.workspace import Scratch

_INPUT_MARKER_FILE = "_input.txt"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on rows with a ``lang``, and drop texts unlikely to be in a known language.

    Null texts and texts with no letters are also dropped. Duplicate rows and null ids get no special handling.
    """
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and line sequences of any length, keeping the first occurrence, and update ``n_chars``.

    Documents with no remaining lines and rows with a null id are dropped. One row is kept per id.
    """
    deduplicated_df = line_dedup.drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster; texts with no words form one cluster.

    Rows with a null id are dropped. One row is kept per id.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote an item in the folder's ``benchmark`` table; null and empty texts are kept.

    Rows with the same id, including a null id, are dropped together.
    """
    benchmark_items = decontamination.split_items(read(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(
        docs, decontamination.find_leaks(docs, benchmark_items)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and a ``round_trips`` decoding check.

    Null and empty texts have no tokens. Duplicate rows and null ids get no special handling.
    """
    return bpe.tokenize(docs, bpe.Tokenizer.load())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's ``documents``, materializing each output as Parquet in the shared folder."""
    with Scratch(spark) as scratch:
        docs, previous_dfs = read(spark, sf_dir), []
        for _, stage in STAGES[:-1]:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.drop(*previous_dfs)
            previous_dfs = [docs]
        return scratch.result(STAGES[-1][1](spark, docs, sf_dir))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, out_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage to ``<out_dir>/<name>.parquet`` so the run can be resumed.

    Checkpoints are published atomically, and stages that already have one are skipped, so the input must not
    change between runs. Raises ValueError if ``out_dir`` was initialized from a different input folder.
    """
    output_folder = Folder(spark, out_dir)
    input_path = Folder(spark, sf_dir).path
    docs = read(spark, sf_dir)
    if (
        not output_folder.publish_text(_INPUT_MARKER_FILE, input_path)
        and (recorded_path := output_folder.read_text(_INPUT_MARKER_FILE)) != input_path
    ):
        raise ValueError(
            f"{output_folder.path} holds the stages of {recorded_path}, not those of {input_path}"
        )
    for name, stage in STAGES:
        if not output_folder.has(f"{name}.parquet"):
            staging_dir = f"_draft-{uuid.uuid4().hex}"
            try:
                stage(spark, docs, sf_dir).write.parquet(
                    f"{output_folder.path}/{staging_dir}", compression="zstd"
                )
                output_folder.publish_folder(staging_dir, f"{name}.parquet")
            finally:
                output_folder.delete(staging_dir)
        docs = read(spark, output_folder.path, name)
    return docs


def get_removal_report(spark: SparkSession, sf_dir: str, out_dir: str) -> DataFrame:
    """Return each distinct input ``doc_id`` with the stage it was ``dropped_by``, or null if it was kept.

    Requires the checkpoints written by :func:`run_with_checkpoints`.
    """
    stage_names = [name for name, _ in STAGES]
    dfs = [read(spark, sf_dir), *(read(spark, out_dir, name) for name in stage_names)]
    progress_dfs = (
        df.select("doc_id", lit(stages_passed).alias("passed"))
        for stages_passed, df in enumerate(dfs)
    )
    dropped_by = get(lit(stage_names), F.max("passed")).alias("dropped_by")
    return reduce(DataFrame.union, progress_dfs).groupBy("doc_id").agg(dropped_by)
