"""Run one catalogue job from the command line.

    python -m bulkmerge JOB TABLES_DIR [OUTPUT_DIR]

JOB is the name of a function in `bulkmerge.plans.jobs` or
`bulkmerge.plans.streams` (for example `import_payloads` or
`stream_imports`); TABLES_DIR holds the catalogue's Parquet tables.  With
OUTPUT_DIR the result is written there as Parquet, otherwise its first rows
are shown.  Jobs that keep standing tables (`import_into`, `notify_subscribers`,
...) add to those in OUTPUT_DIR instead.  The session comes from `spark-submit` or the local defaults.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from bulkmerge.plans import jobs, recovery, standing, streams


def available_jobs() -> dict:
    out = {}
    for module in (jobs, recovery, standing, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]:
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m bulkmerge", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir", nargs="?")
    args = parser.parse_args(argv)
    job = known[args.job]
    keeps_tables = "out_dir" in inspect.signature(job).parameters
    if args.job == "import_into" and not args.output_dir:
        parser.error("import_into needs OUTPUT_DIR, the folder of the standing catalogue")
    spark = SparkSession.builder.appName(f"bulkmerge-{args.job}").getOrCreate()
    result = job(spark, args.tables_dir, *([args.output_dir] if keeps_tables else []))
    if args.output_dir and not keeps_tables:
        result.write.mode("overwrite").parquet(args.output_dir)
    else:
        result.show(20, truncate=80)


if __name__ == "__main__":
    main()
