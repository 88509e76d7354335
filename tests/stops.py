"""Fault injection: interrupt a job just before or just after a commit becomes visible."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from toteflow.sources.folder import Folder


@contextmanager
def stop_at_publication(number: int, after: bool = False):
    """Raise ``InterruptedError`` at the ``number``-th commit in the block, once all its data files are written."""
    create_text = Folder.create_text
    call_counter = count(1)

    def failing_create_text(folder, name, text):
        should_fail = next(call_counter) == number
        if after or not should_fail:
            create_text(folder, name, text)
        if should_fail:
            raise InterruptedError

    with patch.object(Folder, "create_text", failing_create_text):
        yield
