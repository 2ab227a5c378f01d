"""Small document tables with odd rows for the corpus operators."""

from __future__ import annotations

import pytest

DOCS_DDL = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def make_docs(spark):
    """Documents from (doc_id, text) pairs, over a few partitions."""
    def make(rows, ddl=DOCS_DDL):
        width = len(ddl.split(","))
        return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], ddl)
    return make
