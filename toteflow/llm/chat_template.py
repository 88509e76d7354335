r"""Format chat turns as training text with a loss mask, and parse that text back into turns.

Each turn is rendered as ``<|im_start|>ROLE\nTEXT<|im_end|>\n``. To keep control tokens out of the
text, an extra backslash is inserted wherever ``<`` is followed by zero or more backslashes and ``|``.
All other backslashes are left unchanged. Roles are percent-encoded.
"""

import re
from collections.abc import Collection
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from toteflow.llm.frames import use_small_batches, expand_struct

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def format_chats(
    chats: DataFrame, loss_roles: Collection[str] = ("assistant",)
) -> DataFrame:
    """Render each row's ``turns`` into ``formatted`` and ``loss_spans`` columns, replacing existing ones.

    Each span is a zero-based, end-exclusive range of code points covering the text of one turn whose
    role is in ``loss_roles``, excluding the markers. Null ``turns`` yield nulls, an empty list yields
    an empty string, and a null role or text is treated as empty. Text is never truncated, duplicate
    rows are allowed, and empty input returns an empty DataFrame.
    """
    use_small_batches(chats.sparkSession)

    def render_chat(turns: list[dict]) -> tuple[str, list]:
        parts, spans, offset = [], [], 0
        for turn in turns:
            header = f"{TURN_START}{quote(turn['role'] or '')}\n"
            text = re.sub(r"<(?=\\*\|)", r"<\\", turn["text"] or "")
            if turn["role"] in loss_roles:
                spans.append((offset + len(header), offset + len(header) + len(text)))
            parts.append(f"{header}{text}{TURN_END}\n")
            offset += len(parts[-1])
        return "".join(parts), spans

    @arrow_udf("formatted string, loss_spans array<struct<start: long, end: long>>")
    def format_turns(turns: pa.Array) -> pa.Array:
        rendered = [
            (None, None) if chat is None else render_chat(chat)
            for chat in turns.to_pylist()
        ]
        return pa.array(
            rendered, pa.struct({"formatted": pa.string(), "loss_spans": _SPANS_TYPE})
        )

    return expand_struct(chats, format_turns("turns"))


def parse_formatted_chats(chats: DataFrame) -> DataFrame:
    """Parse ``formatted`` into ``turns`` and concatenate the unescaped ``loss_spans`` text into ``loss_text``.

    Null text yields nulls, empty text yields no turns, and null spans yield an empty ``loss_text``.
    Existing columns with either name are replaced. Text may be any length, duplicate rows are allowed,
    and empty input returns an empty DataFrame.
    """
    use_small_batches(chats.sparkSession)

    def unescape(text: str) -> str:
        return re.sub(r"<\\(?=\\*\|)", "<", text)

    def parse_chat(formatted: str | None, spans: list[dict] | None) -> tuple:
        if formatted is None:
            return None, None
        turns = [
            (unquote(role), unescape(text))
            for role, text in _TURN_PATTERN.findall(formatted)
        ]
        return turns, "".join(
            unescape(formatted[span["start"] : span["end"]]) for span in spans or []
        )

    @arrow_udf("turns array<struct<role: string, text: string>>, loss_text string")
    def parse_turns(formatted: pa.Array, spans: pa.Array) -> pa.Array:
        parsed = list(map(parse_chat, formatted.to_pylist(), spans.to_pylist()))
        return pa.array(
            parsed, pa.struct({"turns": _TURNS_TYPE, "loss_text": pa.string()})
        )

    return expand_struct(chats, parse_turns("formatted", "loss_spans"))
