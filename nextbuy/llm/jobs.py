"""Corpus jobs. Each applies one operator to an entire table of a dataset and reports per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.llm.chat.conversations import format_branches
from nextbuy.llm.chat.reply_trees import (
    build_reply_chains,
    select_best_paths,
    content_id,
)
from nextbuy.llm.chat.template import parse_turns, extract_loss_text
from nextbuy.llm.corpus import read_corpus
from nextbuy.llm.decontamination.matching import (
    DEFAULT_MATCHING,
    MatchSettings,
    find_matches,
    count_matched_words,
)
from nextbuy.llm.extraction.examples import generate_synthetic_pages
from nextbuy.llm.extraction.main_text import learn_weights, main_text
from nextbuy.llm.line_dedup import DEFAULT_RUNS, RunSettings, remove_repeated_runs
from nextbuy.llm.near_duplicates.groups import (
    DEFAULT_SIMHASH,
    SimHashSettings,
    near_duplicate_groups,
)
from nextbuy.llm.packing.pieces import tokenise_and_split
from nextbuy.llm.packing.sequences import assign_sequences
from nextbuy.llm.pii.detection import detect_pii
from nextbuy.llm.pii.examples import generate_synthetic_sentences
from nextbuy.llm.pii.patterns import PATTERN_KINDS
from nextbuy.llm.pii.tagger import train_tagger
from nextbuy.llm.quality.discriminant import (
    DEFAULT_SHRINKAGE,
    Shrinkage,
    fit_quality_model,
    text_statistics,
)
from nextbuy.llm.quality.rules import (
    DEFAULT_RULES,
    QualityRules,
    evaluate_quality_rules,
)
from nextbuy.llm.toxicity.classifier import (
    DEFAULT_TOXICITY,
    ToxicitySettings,
    fit_toxicity_model,
)
from nextbuy.operators.skew import repartition_for_parallelism
from nextbuy.sources.workspace import materialize

SEQUENCE_LENGTH = 2048


def extract_main_text(
    spark: SparkSession, source: str, labelled_pages: str | None = None
) -> DataFrame:
    """Extract the article text from each web page, removing menus, adverts, comments and markup.

    ``labelled_pages`` is a Parquet table ``(html, text)`` to learn the weights from, instead of synthetic pages.
    """
    weights = learn_weights(
        spark.read.parquet(labelled_pages)
        if labelled_pages
        else generate_synthetic_pages(spark)
    )
    pages = repartition_for_parallelism(read_corpus(spark, source, "pages"))
    texts = pages.select(
        "page_id", "url", main_text(F.col("html"), weights).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def apply_quality_rules(
    spark: SparkSession, source: str, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Report each document's counts and whether it passes the fixed rules and its language and source outlier check."""
    results = evaluate_quality_rules(read_corpus(spark, source, "documents"), rules)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def score_quality(
    spark: SparkSession,
    source: str,
    shrinkage: Shrinkage = DEFAULT_SHRINKAGE,
    threshold: float = 0.5,
) -> DataFrame:
    """Predict each document's probability of being high quality. A third of the labels is held out for evaluation."""
    docs = repartition_for_parallelism(read_corpus(spark, source, "documents"))
    held_out = _is_in_fold(1, n_folds=3)
    features = materialize(
        docs.select("doc_id", text_statistics(F.col("text")).alias("statistics")),
        "statistics",
    )
    model = fit_quality_model(
        features.join(
            _read_training_labels(spark, source, "quality", held_out), "doc_id"
        ),
        shrinkage,
    )
    return _score_held_out(
        features, held_out, model.score(F.col("statistics")), threshold
    )


def score_toxicity(
    spark: SparkSession,
    source: str,
    settings: ToxicitySettings = DEFAULT_TOXICITY,
    threshold: float = 0.3,
) -> DataFrame:
    """Predict each document's probability of being toxic. A quarter of the labels is held out for evaluation."""
    docs = read_corpus(spark, source, "documents")
    held_out = _is_in_fold(2, n_folds=4)
    model = fit_toxicity_model(
        docs, _read_training_labels(spark, source, "toxic", held_out), settings
    )
    return _score_held_out(
        repartition_for_parallelism(docs),
        held_out,
        model.score(F.col("text")),
        threshold,
    )


def find_personal_data(
    spark: SparkSession, source: str, labelled_sentences: str | None = None
) -> DataFrame:
    """Report each document's PII spans as kind:start:end, with counts and a digest of the pattern-matched spans.

    ``labelled_sentences`` is a Parquet table ``(text, spans)`` to train the tagger on, instead of synthetic sentences.
    """
    tagger = train_tagger(
        spark.read.parquet(labelled_sentences)
        if labelled_sentences
        else generate_synthetic_sentences(spark)
    )
    docs = repartition_for_parallelism(read_corpus(spark, source, "documents"))
    detections = docs.select("doc_id", detect_pii(F.col("text"), tagger).alias("found"))
    pattern_spans = F.filter("found", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        digest,
        format_spans(F.col("found")).alias("spans"),
    )


def deduplicate_lines(
    spark: SparkSession, source: str, settings: RunSettings = DEFAULT_RUNS
) -> DataFrame:
    """Remove duplicate runs of lines, keeping the first occurrence, and report the lines removed per document."""
    cleaned = remove_repeated_runs(
        read_corpus(spark, source, "documents"), settings, report="removed_runs"
    )
    n_removed = F.aggregate(
        "removed_runs",
        F.lit(0).cast("bigint"),
        lambda acc, run: acc + run["last"] - run["first"] + 1,
    )
    return cleaned.withColumns(
        {"n_chars": F.length("text").cast("bigint"), "n_removed_lines": n_removed}
    )


def group_near_duplicates(
    spark: SparkSession, source: str, settings: SimHashSettings = DEFAULT_SIMHASH
) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate connected component."""
    groups = near_duplicate_groups(read_corpus(spark, source, "documents"), settings)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def report_contamination(
    spark: SparkSession, source: str, settings: MatchSettings = DEFAULT_MATCHING
) -> DataFrame:
    """Report each document's verbatim benchmark overlap: matched word count, benchmark items and match positions."""
    doc_matches = find_matches(
        read_corpus(spark, source, "documents"),
        read_corpus(spark, source, "benchmark"),
        settings,
    )
    item_ids = F.sort_array(F.array_distinct("matches.item_id"))
    return doc_matches.select(
        "doc_id",
        "n_words",
        count_matched_words(F.col("matches")).alias("n_hit"),
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
        "matches",
    )


def format_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Apply the chat template to each conversation and add a loss mask over the assistant messages."""
    return format_turns(read_corpus(spark, source, "conversations"))


def format_reply_trees(
    spark: SparkSession, messages_path: str, branches_per_tree: int = 1
) -> DataFrame:
    """Format the highest-scoring branches of each reply tree as separate conversations with loss masks.

    ``messages_path`` is a Parquet table ``(tree_id, message_id, parent_id, role, text, score)``.
    """
    messages = spark.read.parquet(messages_path)
    paths = select_best_paths(
        messages.withColumn("content_id", content_id()), branches_per_tree
    )
    return format_branches(paths, messages)


def format_turns(turns: DataFrame) -> DataFrame:
    """Format linear conversations ``(conv_id, turn, role, text)`` as ``(conv_id, text, loss_mask)``."""
    turns = turns.select(F.col("conv_id").alias("tree_id"), "turn", "role", "text")
    formatted = format_branches(select_best_paths(build_reply_chains(turns)), turns)
    return formatted.select(F.col("tree_id").alias("conv_id"), "text", "loss_mask")


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Compute counts and digests of the turns and the loss text, using only the formatted conversations."""
    text = F.col("text")
    parsed = formatted.withColumns(
        {
            "turns": parse_turns(text),
            "learned": extract_loss_text(text, F.col("loss_mask")),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length(text).cast("bigint").alias("formatted_chars"),
    )


def plan_packing(
    spark: SparkSession,
    source: str,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Assign each tokenised document chunk a sequence and offset, replacing its token ids with a checksum.

    ``tokenizer_path`` is a ``tokenizers`` JSON file and defaults to the byte-level BPE in ``$TOKENIZER_DIR``.
    """
    chunks = tokenise_and_split(
        read_corpus(spark, source, "documents"), sequence_length, tokenizer_path
    )
    return assign_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), sequence_length
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def _read_training_labels(
    spark: SparkSession, source: str, label_column: str, held_out: Column
) -> DataFrame:
    return (
        read_corpus(spark, source, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_column).alias("label"))
    )


def _score_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


# Jobs that take a source dataset as input.
JOBS = (
    extract_main_text,
    apply_quality_rules,
    score_quality,
    score_toxicity,
    find_personal_data,
    deduplicate_lines,
    group_near_duplicates,
    report_contamination,
    format_conversations,
    plan_packing,
)
