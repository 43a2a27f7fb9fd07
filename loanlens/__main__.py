"""Command line: run the batch, the load path, the streams or one report.

    python -m loanlens batch --root /data/loans --out /reports/2024-12
    spark-submit --py-files loanlens.zip loanlens/__main__.py batch --root ... --out ...
    python -m loanlens report state_kpis --root /data/loans --out /reports/state_kpis
    python -m loanlens ingest --root /data/loans --table /tables/originations --quarantine /tables/q
    python -m loanlens upsert --root /data/loans --stored /tables/orig --out /tables/orig_v2 --quarantine /tables/q2
    python -m loanlens load-months --root /data/loans --table /tables/performance
    python -m loanlens stream-cards --source /landing/cards --state /checkpoints/cards
    python -m loanlens stream-performance --source /landing/perf --state /checkpoints/perf

Reports are written as Parquet (``--format csv`` for headed CSV). The session is built with
the package defaults; ``--cluster`` adds the large-cluster settings and ``--conf k=v``
overrides any setting.
"""

from __future__ import annotations

import argparse
import sys

from loanlens.session import build_session


def _parser() -> argparse.ArgumentParser:
    # Session options are accepted before or after the command.
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--cluster", action="store_true", default=argparse.SUPPRESS,
                        help="use the large-cluster settings")
    common.add_argument("--conf", action="append", default=argparse.SUPPRESS, metavar="KEY=VALUE")
    p = argparse.ArgumentParser(prog="loanlens", description=__doc__.splitlines()[0],
                                parents=[common])
    sub = p.add_subparsers(dest="command", required=True)

    def command(name: str, **kwargs) -> argparse.ArgumentParser:
        return sub.add_parser(name, parents=[common], **kwargs)

    b = command("batch", help="run every report over the tables into --out")
    b.add_argument("--root", required=True)
    b.add_argument("--out", required=True)
    b.add_argument("--parallelism", type=int, default=8)

    r = command("report", help="run one named report")
    r.add_argument("name")
    r.add_argument("--root", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    r.add_argument("--as-of", default=None, help="reporting date for reports that take one")
    r.add_argument("--overwrite", action="store_true", help="replace --out if it exists")

    i = command("ingest", help="parse origination_lines, quarantine, append")
    i.add_argument("--root", required=True)
    i.add_argument("--table", required=True)
    i.add_argument("--quarantine", required=True)
    i.add_argument("--fail-on-reject", action="store_true")

    u = command("upsert", help="merge origination_lines into a stored origination table")
    u.add_argument("--root", required=True)
    u.add_argument("--stored", required=True)
    u.add_argument("--out", required=True)
    u.add_argument("--quarantine", required=True)

    m = command("load-months", help="write loan_performance month-partitioned")
    m.add_argument("--root", required=True)
    m.add_argument("--table", required=True)

    for name in ("stream-cards", "stream-performance"):
        s = command(name, help="process everything available at --source and stop")
        s.add_argument("--source", required=True)
        s.add_argument("--state", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    conf = dict(kv.split("=", 1) for kv in getattr(args, "conf", []))
    spark = build_session(conf=conf, cluster=getattr(args, "cluster", False))
    if args.command == "batch":
        from loanlens.plans.batch import run_batch
        status = run_batch(spark, args.root, args.out, parallelism=args.parallelism)
        failed = status.where("NOT ok").count()
        print(f"{status.count() - failed} reports written, {failed} failed; status in {args.out}/status")
        return 1 if failed else 0
    if args.command == "report":
        from loanlens.plans.batch import analytical_queries
        query = analytical_queries().get(args.name)
        if query is None:
            print(f"unknown report {args.name}", file=sys.stderr)
            return 2
        params = {"as_of": args.as_of} if args.as_of else {}
        writer = query(spark, args.root, **params).write.mode(
            "overwrite" if args.overwrite else "errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
        return 0
    from loanlens.sources.tables import ORIGINATION_LINES, read_table
    if args.command == "ingest":
        from loanlens.sources.origination_ingest import ingest_delivery
        report = ingest_delivery(read_table(spark, args.root, ORIGINATION_LINES), args.table,
                                 args.quarantine, fail_on_reject=args.fail_on_reject)
        print(report)
        return 0
    if args.command == "upsert":
        from loanlens.sources.origination_ingest import upsert_delivery
        upsert_delivery(spark, args.stored, read_table(spark, args.root, ORIGINATION_LINES),
                        args.out, args.quarantine)
        return 0
    if args.command == "load-months":
        from loanlens.sources.performance_layout import month_tagged_performance, write_months
        write_months(month_tagged_performance(spark, args.root), args.table)
        return 0
    if args.command == "stream-cards":
        from loanlens.streaming import card_spend
        card_spend.run(spark, args.source, args.state)
        return 0
    from loanlens.streaming import performance_append
    performance_append.run(spark, args.source, args.state)
    return 0


if __name__ == "__main__":
    sys.exit(main())
