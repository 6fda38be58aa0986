from random import Random

import pytest

from linepulse.llm.corpus import read_table, load_default_vocabulary
from tests.llm.support import prose, table, with_conflicting_columns


@pytest.fixture(scope="session")
def long_text():
    """Return about 1 MB of synthetic text."""
    return prose(Random(0), 180_000)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return documents with nulls in every column, blank texts, duplicate rows and IDs, and conflicting column names."""
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "web", 0),
        (3, " \n\t", "en", "web", 3),
        (4, "A row that comes twice.", "en", "web", 23),
        (4, "A row that comes twice.", "en", "web", 23),
        (5, "One id with one text.", "en", "web", 21),
        (5, "Quite another wording, 二番目 \N{TRAM}\0!", "ja", None, 30),
        (None, "This text lacks an id.", "en", "web", 22),
    ]
    columns = dict(zip(("doc_id", "text", "lang", "source", "n_chars"), zip(*rows)))
    return with_conflicting_columns(table(spark, **columns))


@pytest.fixture(scope="session")
def documents(spark, typical):
    return read_table(spark, typical, "documents")


@pytest.fixture(scope="session")
def vocabulary():
    return load_default_vocabulary()
