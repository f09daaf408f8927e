"""Command-line interface. Exits with 0 on success, 1 on a failed model or test, 2 on bad input."""

import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from daybook.cli.arguments import build_parser
from daybook.functions.casts import SourceTypeError
from daybook.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    try:
        spark = build_session() if args.needs_spark else None
        return 0 if args.command(spark, args) else 1
    except (AnalysisException, FileNotFoundError, SourceTypeError, ValueError) as error:
        print(f"daybook: {error}", file=sys.stderr)
        return 2
