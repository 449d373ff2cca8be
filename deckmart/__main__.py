"""Command-line entry point, for ``spark-submit`` or ``python -m deckmart``.

    python -m deckmart load-catalog  --source DIR --local DIR --cloud DIR
    python -m deckmart load-enriched --source DIR --local DIR --cloud DIR [--destination both]
    python -m deckmart build-marts   --source DIR --target DIR
    python -m deckmart refresh       --source DIR --target DIR
    python -m deckmart card-recs     --source DIR --commander NAME

Each command runs one job on the session ``spark-submit`` provides (or a
local one) and prints what it wrote or found.
"""

from __future__ import annotations

import argparse
import logging
import sys

from deckmart.plans import loads, search
from deckmart.session import submitted_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="deckmart", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("load-catalog", "load-enriched"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True)
        p.add_argument("--local", required=True)
        p.add_argument("--cloud", required=True)
        if name == "load-enriched":
            p.add_argument("--destination", default="both", choices=["local", "cloud", "both"])
    for name in ("build-marts", "refresh"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True)
        p.add_argument("--target", required=True)
    p = sub.add_parser("card-recs")
    p.add_argument("--source", required=True)
    p.add_argument("--commander", required=True)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("deckmart").setLevel(logging.INFO)

    spark = submitted_session()
    if args.command == "load-catalog":
        out = loads.load_catalog(spark, args.source,
                                 roots={"local": args.local, "cloud": args.cloud})
        print(f"catalog rows: {out.count()}")
    elif args.command == "load-enriched":
        loads.load_enriched(spark, args.source, roots={"local": args.local, "cloud": args.cloud},
                            destination=args.destination).show(truncate=False)
    elif args.command == "build-marts":
        loads.build_marts(spark, args.source, args.target).show(truncate=False)
    elif args.command == "refresh":
        print(f"card mart rows: {loads.refresh_all(spark, args.source, args.target).count()}")
    elif args.command == "card-recs":
        found = search.cards_for_commander(spark, args.source, args.commander)
        print(*found.columns, sep="\t")
        for row in found.toLocalIterator():
            print(*row, sep="\t")
    return 0


if __name__ == "__main__":
    sys.exit(main())
