"""Entry point for ``python -m nextbuy.llm JOB ...`` and ``spark-submit``."""

import sys

from nextbuy.cli import main
from nextbuy.llm.jobs import JOBS, format_reply_trees

if __name__ == "__main__":
    sys.exit(main(jobs=[*JOBS, format_reply_trees], program="nextbuy.llm"))
