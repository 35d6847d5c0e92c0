"""Command-line interface for the corpus operators: run a plan on a folder of tables and write the result as Parquet."""

import argparse
import inspect
import json
from collections.abc import Sequence

from logwright.llm import plans
from logwright.session import build_session
from logwright.sources.filesystem import FileSystem

# Maps each plan to the CLI flags for its keyword arguments.
_PLANS = {
    plans.license_scan: {},
    plans.url_verdicts: {},
    plans.quality_outliers: {},
    plans.quality_scores: {},
    plans.exact_dedup: {},
    plans.simhash_dedup: {},
    plans.suffix_array_dedup: {},
    plans.curriculum_mix: {},
    plans.sentencepiece_ids: {
        "--model": {"dest": "model_path", "help": "a local SentencePiece model file"}
    },
    plans.min_cost_reshard: {
        "--shards": {
            "type": int,
            "required": True,
            "help": "how many shards of equal bytes to fill",
        },
        "--moved-to": {
            "dest": "output",
            "required": True,
            "help": "a new folder for the rewritten files",
        },
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    master, plan, tables_dir, result_dir = map(
        options.pop, ("master", "plan", "tables", "result")
    )
    spark = build_session(master)
    # Fail fast: Spark only checks the output path on write, after a plan has done much of its work.
    if FileSystem(spark, result_dir).exists(result_dir):
        parser.error(f"{result_dir} exists already")
    plan(spark, tables_dir, **options).write.parquet(result_dir)
    print(
        json.dumps(
            {"result": result_dir, "rows": spark.read.parquet(result_dir).count()}
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m logwright.llm", description=__doc__
    )
    parser.add_argument("--master", help="by default the one given to spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="plan")
    for plan, flags in _PLANS.items():
        doc = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            plan.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "tables",
            help="the folder with documents.parquet, labels.parquet and pages.parquet",
        )
        subparser.add_argument("result", help="a new folder for the result")
        for flag, settings in flags.items():
            subparser.add_argument(flag, **settings)
        subparser.set_defaults(plan=plan)
    return parser
