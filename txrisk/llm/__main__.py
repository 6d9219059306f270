"""Entry point for ``python -m txrisk.llm``: one subcommand per job in ``txrisk.llm.jobs``."""

import argparse
from collections.abc import Sequence

from txrisk.cli import dispatch
from txrisk.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the corpus job specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="txrisk.llm", description="Corpus preparation on Spark."
    )
    batch_jobs = {
        name: job for name, job in vars(jobs).items() if name.startswith("run_")
    }
    dispatch(parser, argv, batch_jobs, stream_jobs={})


if __name__ == "__main__":
    main()
