"""Command line: run a job over a folder of delivered CSV files.

    python -m cinemetric gr     IN_DIR OUT_DIR   # genre job
    python -m cinemetric gt     IN_DIR OUT_DIR   # tag job
    python -m cinemetric all    IN_DIR OUT_DIR   # genre job, then tag job
    python -m cinemetric sample IN_DIR OUT_DIR [--seed 42]

IN_DIR holds movies.csv, ratings.csv, genome-scores.csv and genome-tags.csv
(with or without header rows). Errors propagate and give a non-zero exit
status; an unknown task is an error. Spark settings come from the usual
``spark-submit`` options or the environment.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from cinemetric.plans.files_job import run_genre_job_on_files, run_tag_job_on_files
from cinemetric.plans.sample_job import sample_lines, write_line_sample
from cinemetric.session import build_session
from cinemetric.sinks.text import refuse_same_folder
from cinemetric.sources.delimited import read_lines

TASKS = ("gr", "gt", "all", "sample")


def _files(in_dir: str, *names: str) -> list[str]:
    return [f"{in_dir.rstrip('/')}/{name}" for name in names]


def run(task: str, in_dir: str, out_dir: str, seed: int = 42) -> None:
    spark = build_session()
    if task in ("gr", "all"):
        movies, ratings = _files(in_dir, "movies.csv", "ratings.csv")
        run_genre_job_on_files(spark, movies, ratings, out_dir)
    if task in ("gt", "all"):
        run_tag_job_on_files(spark, _files(in_dir, "genome-tags.csv", "genome-scores.csv"),
                             out_dir)
    if task == "sample":
        refuse_same_folder(in_dir, out_dir)
        names = ("movies.csv", "ratings.csv", "genome-tags.csv", "genome-scores.csv")
        delivery = in_dir.rstrip("/").rsplit("/", 1)[-1] or "input"
        lines = read_lines(spark, _files(in_dir, *names))
        numbered = lines.select(
            F.concat(F.lit(delivery + "/"), F.substring_index("file", "/", -1)).alias("file"),
            F.monotonically_increasing_id().alias("line_no"), "line")
        write_line_sample(sample_lines(numbered, seed=seed), out_dir)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cinemetric", description=__doc__.splitlines()[0])
    parser.add_argument("task", choices=TASKS)
    parser.add_argument("in_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--seed", type=int, default=42)
    args = parser.parse_args(argv)
    run(args.task, args.in_dir, args.out_dir, args.seed)
    return 0


if __name__ == "__main__":
    sys.exit(main())
