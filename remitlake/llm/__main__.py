"""Run one corpus job on a folder of Parquet tables, and write its result to a new folder."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from remitlake.llm import jobs
from remitlake.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_texts,
        jobs.license_scan,
        jobs.toxicity_scores,
        jobs.quality_scores,
        jobs.exact_duplicates,
        jobs.near_duplicates,
        jobs.embedding_duplicates,
        jobs.source_mix,
        jobs.packed_pieces,
        jobs.document_shards,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(prog="remitlake.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--source-dir", required=True, help="folder of <table>.parquet")
    parser.add_argument("--save", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](spark or build_session(), args.source_dir).write.parquet(args.save)


if __name__ == "__main__":
    main()
