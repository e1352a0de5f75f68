import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def docs(spark):
    """Small documents made up for the tests: nulls, blanks, copies, clashing column names."""
    plain = " ".join(f"word{i} and some text" for i in range(20))
    rows = [(1, plain, "en"), (2, plain, "en"), (3, None, None), (4, "", "en"), (5, " \n\t ", None),
            (None, plain + " end", "en"), (6, "été " * 40, "fr"), (7, "### %%% $$$ " * 30, None),
            (7, "### %%% $$$ " * 30, None), (8, "x" * 30_000 + " y" * 5_000, "en")]
    return spark.createDataFrame([(*r, "src", 0, "kept", 1.5) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, "
                                 "sequence_id string, score double")
