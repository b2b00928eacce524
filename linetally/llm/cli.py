"""Apply a corpus operator to a Parquet table and write the result to a new table.

Filters preserve all input columns, so commands can be chained.
"""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from linetally.llm.bpe import decode_documents, default_tokenizer_path, encode_documents
from linetally.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    split_items,
)
from linetally.llm.embedding_dedup import (
    NNDescentConfig,
    cluster_near_duplicate_vectors,
)
from linetally.llm.examples import MAX_EXAMPLES
from linetally.llm.html_text import extract_main_text
from linetally.llm.line_dedup import MIN_BYTES as MIN_RUN_BYTES
from linetally.llm.line_dedup import MIN_LINES, remove_repeated_lines
from linetally.llm.minhash import MinHashConfig, drop_near_duplicates
from linetally.llm.quality import fit_quality, quality_score
from linetally.llm.queries import DECISION_THRESHOLD
from linetally.llm.sharding import write_shards
from linetally.llm.suffix_dedup import MIN_BYTES, remove_repeated_substrings
from linetally.llm.toxicity import drop_toxic, fit_toxicity
from linetally.session import build_session
from linetally.storage.filesystem import Location

Command = Callable[[DataFrame, Namespace], None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, failing fast if the output path already exists."""
    args = _build_parser().parse_args(argv)
    spark = spark or build_session()
    if Location(spark, args.output).exists():
        raise FileExistsError(args.output)
    args.run(spark.read.parquet(args.input), args)


def _extract(pages: DataFrame, args: Namespace) -> None:
    """Replace each web page's HTML with its main text."""
    extract_main_text(pages).write.parquet(args.output)


def _drop_toxic(docs: DataFrame, args: Namespace) -> None:
    """Keep documents whose toxicity probability is below the threshold."""
    drop_toxic(
        docs, _fit_model(fit_toxicity, docs, args), args.threshold
    ).write.parquet(args.output)


def _filter_quality(docs: DataFrame, args: Namespace) -> None:
    """Keep documents whose probability of being high quality is at least the threshold."""
    score = quality_score(_fit_model(fit_quality, docs, args))
    docs.filter(score >= args.threshold).write.parquet(args.output)


def _dedup_lines(docs: DataFrame, args: Namespace) -> None:
    """Remove runs of lines that appear earlier in the corpus."""
    remove_repeated_lines(docs, args.min_lines, args.min_bytes).write.parquet(
        args.output
    )


def _dedup_substrings(docs: DataFrame, args: Namespace) -> None:
    """Remove repeated byte substrings and write each doc_id, its text and the removed spans."""
    remove_repeated_substrings(docs, args.min_bytes).drop("kept_bytes").write.parquet(
        args.output
    )


def _dedup_documents(docs: DataFrame, args: Namespace) -> None:
    """Keep the first document in each near-duplicate cluster."""
    config = MinHashConfig(args.shingle_words, args.percent)
    drop_near_duplicates(docs, config).write.parquet(args.output)


def _cluster_embeddings(embeddings: DataFrame, args: Namespace) -> None:
    """Write each vec_id with its near-duplicate cluster."""
    cluster_near_duplicate_vectors(
        embeddings, NNDescentConfig(args.cosine)
    ).write.parquet(args.output)


def _decontaminate(docs: DataFrame, args: Namespace) -> None:
    """Drop documents containing benchmark items, given as question and answer or as text."""
    items = docs.sparkSession.read.parquet(args.benchmark)
    if not {"question", "answer"} <= set(items.columns):
        items = split_items(items)
    rule = ContaminationRule(min_overlap=args.min_overlap)
    drop_contaminated(docs, items, rule).write.parquet(args.output)


def _encode(docs: DataFrame, args: Namespace) -> None:
    """Replace each text with its token ids."""
    encoded = encode_documents(docs, args.tokenizer or default_tokenizer_path())
    encoded.drop("text").write.parquet(args.output)


def _decode(rows: DataFrame, args: Namespace) -> None:
    """Replace token ids with the decoded text."""
    decoded = decode_documents(rows, args.tokenizer or default_tokenizer_path())
    texts = decoded.drop("token_ids", "text").withColumnRenamed("decoded", "text")
    texts.write.parquet(args.output)


def _shard(rows: DataFrame, args: Namespace) -> None:
    """Write rows to deterministic shards, one per weight."""
    write_shards(rows, args.output, args.weights, args.key)


def _fit_model(fit_fn: Callable, docs: DataFrame, args: Namespace) -> Callable:
    """Fit a classifier, raising if no documents are labelled.

    Without training examples every score would be 0.5, so a filter would keep all rows or none.
    """
    model = fit_fn(docs, docs.sparkSession.read.parquet(args.labels), args.max_examples)
    if model is None:
        raise ValueError(f"{args.labels} labels none of the documents")
    return model


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m linetally.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *tables: str, **defaults: object
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument("input", help="a Parquet table")
        command.add_argument("output", help="a path that does not exist yet")
        for table in tables:
            command.add_argument(f"--{table}", required=True, help="a Parquet table")
        for option, value in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            command.add_argument(
                flag, type=type(value), default=value, help="default: %(default)s"
            )
        return command

    add_command("extract", _extract)
    for name, handler in (("drop-toxic", _drop_toxic), ("keep-good", _filter_quality)):
        add_command(
            name,
            handler,
            "labels",
            threshold=DECISION_THRESHOLD,
            max_examples=MAX_EXAMPLES,
        )
    add_command(
        "dedup-lines", _dedup_lines, min_lines=MIN_LINES, min_bytes=MIN_RUN_BYTES
    )
    add_command("dedup-substrings", _dedup_substrings, min_bytes=MIN_BYTES)
    add_command(
        "dedup-documents",
        _dedup_documents,
        shingle_words=MinHashConfig.shingle_words,
        percent=MinHashConfig.percent,
    )
    add_command("group-vectors", _cluster_embeddings, cosine=NNDescentConfig.threshold)
    add_command(
        "decontaminate",
        _decontaminate,
        "benchmark",
        min_overlap=ContaminationRule.min_overlap,
    )
    for name, handler in (("encode", _encode), ("decode", _decode)):
        add_command(name, handler).add_argument(
            "--tokenizer", help="default: the one in TOKENIZER_DIR"
        )
    shard_parser = add_command("shard", _shard, key="doc_id")
    shard_parser.add_argument("--weights", type=float, nargs="+", required=True)
    return parser
