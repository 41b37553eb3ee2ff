"""Where the tables for the tests lie."""

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """Folder of one copy of the tables: sf0.001, sf0.01, sf0.1 or odd."""
    return f"{DATA_DIR}/{name}"
