"""Command line for the ready-made jobs, for ``spark-submit`` or ``python -m goldrec``.

Examples (``goldrec.zip`` is the zipped package folder)::

    spark-submit --py-files goldrec.zip goldrec/__main__.py individual-lines /data/exports /data/out/individuals --start 1 --stop 2
    python -m goldrec provider-nested /data/exports /data/out/providers --golden
    python -m goldrec feed /data/landing/feed /data/out/feed
    python -m goldrec extract /data/exports /data/out/opportunity

Every job writes under the output folder given and fails if its targets
exist (the feed job overwrites ``<out>/parquet``).  A short JSON summary of
the counts is printed at the end.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="goldrec", description="Run a goldrec job.")
    sub = p.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str, source: str = "tables") -> argparse.ArgumentParser:
        j = sub.add_parser(name, help=help_text)
        j.add_argument(source, help="input folder")
        j.add_argument("out", help="output folder")
        return j

    for name, text in [
        ("individual-lines", "six-field lines per individual, plus quarantine"),
        ("individual-full-lines", "sixteen-field lines per individual, plus quarantine"),
        ("provider-lines", "fourteen-field lines per provider, plus quarantine"),
    ]:
        j = job(name, text)
        j.add_argument("--start", help="first row key (inclusive, byte order)")
        j.add_argument("--stop", help="row key to stop before (byte order)")
    job("individual-active", "non-deleted individual snapshot as Parquet")
    j = job("provider-nested", "nested provider records as Parquet, plus quarantine")
    j.add_argument("--golden", action="store_true", help="full records with identifier history")
    j.add_argument("--no-carry-forward", action="store_true", help="with --golden: leave what a role or identifier lacks empty")
    job("provider-file-lines", "provider XML line files to six-field lines", source="lines")
    job("provider-file-records", "provider XML line files to six Parquet columns", source="lines")
    j = job("feed", "headerless pipe-delimited files to Parquet", source="files")
    j.add_argument("--fields", type=int, help="column count (default: that of the first line)")
    j = job("extract", "opportunity table copied to Parquet with counts")
    j.add_argument("--jdbc-url", help="read the table from this database; the input is then the table's name there")
    j.add_argument("--partition-column", help="integer column that splits the read from the database")
    j.add_argument("--partitions", type=int, default=10, help="number of parallel reads")
    j.add_argument("--properties", help="JSON file with further JDBC properties, such as the user and password")
    job("validity", "quarantine rows of both cell tables")
    return p


def jdbc_source(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The table that the extract job's options name in a database."""
    from goldrec.sources.jdbc import read_balanced, read_jdbc

    properties = {}
    if args.properties:
        with open(args.properties) as f:
            properties = json.load(f)
    if not args.partition_column:
        return read_jdbc(spark, args.jdbc_url, args.tables, properties)
    return read_balanced(spark, args.jdbc_url, args.tables, args.partition_column, properties, args.partitions)


def run(spark: SparkSession, args: argparse.Namespace) -> dict:
    from goldrec.plans import cells, feed, individual, opportunity, provider
    from goldrec.plans.tables import table
    from goldrec.sources.text import read_xml_lines

    if args.job in ("individual-lines", "individual-full-lines"):
        return individual.run_snapshot_lines(spark, args.tables, args.out, args.start, args.stop,
                                             full=args.job == "individual-full-lines")
    if args.job == "provider-lines":
        return provider.run_snapshot_lines(spark, args.tables, args.out, args.start, args.stop)
    if args.job == "individual-active":
        return {"written": individual.run_active_records(spark, args.tables, args.out)}
    if args.job == "provider-nested":
        return provider.run_current_keys(spark, args.tables, args.out, args.golden, not args.no_carry_forward)
    if args.job == "provider-file-lines":
        return provider.run_file_lines(spark, read_xml_lines(spark, args.lines), args.out)
    if args.job == "provider-file-records":
        return provider.run_file_records(spark, read_xml_lines(spark, args.lines), args.out)
    if args.job == "feed":
        return {"written": feed.run_delimited_to_parquet(spark, args.files, args.out, n_fields=args.fields).count()}
    if args.job == "extract":
        source = jdbc_source(spark, args) if args.jdbc_url else table(spark, args.tables, opportunity.SOURCE)
        res = opportunity.run_extract(spark, source, args.out)
        return {"total": res["total"]}
    if args.job == "validity":
        return {"quarantined": cells.run_payload_validity(spark, args.tables, args.out)}
    raise ValueError(args.job)


def main(argv: list[str] | None = None) -> dict:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"goldrec-{args.job}").getOrCreate()
    summary = run(spark, args)
    print(json.dumps(summary))
    return summary


if __name__ == "__main__":
    main()
