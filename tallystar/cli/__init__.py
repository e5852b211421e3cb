"""CLI entry point. Commands exit with status 1 if input is rejected or a quality check fails."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from tallystar.cli.arguments import build_parser
from tallystar.errors import DataError
from tallystar.session import build_session, temporary_scratch

log = logging.getLogger("tallystar")


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    try:
        with temporary_scratch(spark):
            return 0 if args.command(spark, args) else 1
    except DataError as error:
        log.error("%s", error)
        return 1
