"""Command-line entry point for the corpus jobs: ``python -m stallsight.llm JOB DATA_DIR``."""

from stallsight.cli import main
from stallsight.llm import corpus, queries

if __name__ == "__main__":
    main(modules=[queries], settings=corpus.SESSION_SETTINGS)
