"""CLI entry point for the corpus jobs: ``python -m shopfloor.llm JOB DATA_DIR [options]``."""

import argparse

from shopfloor.cli import discover_jobs, run_command
from shopfloor.llm import queries

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        prog="shopfloor.llm", description="Prepare text corpora."
    )
    run_command(parser, discover_jobs(queries))
