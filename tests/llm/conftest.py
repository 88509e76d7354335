from pathlib import Path

import numpy as np
import pytest

from toteflow.llm.words import Words


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def large_dir(small_dir):
    return str(Path(small_dir).with_name("sf0.1"))


@pytest.fixture
def colliding_words():
    """Return a ``Words`` subclass that forces hash collisions between words of the same length."""

    class CollidingWords(Words):
        def hashes(self):
            return (self.ends - self.starts).astype(np.uint64)

    return CollidingWords
