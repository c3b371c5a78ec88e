"""Command-line interface for running scheduled and ad hoc jobs."""

import logging
from collections.abc import Sequence

from paytally.cli.commands import build_parser
from paytally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Arguments are validated before Spark starts or anything is written."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("paytally").setLevel(logging.INFO)
    options.run(build_session(), options)
