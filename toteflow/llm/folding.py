"""Normalize obfuscated spellings, such as homoglyphs and leetspeak, that are used to evade word filters."""

import re
import unicodedata

# Cyrillic, Greek and other homoglyphs of Latin letters. Uppercase is listed only if the lowercase form looks different.
_HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјһӏԁԛԝ", "abekmhopctyxsijhldqw")),
    **dict(zip("αβεζηικμνορτυχω", "abeznikuvoptuxw")),
    **dict(zip("ΗΜΝΥ", "hmny")),
    **dict(zip("øđıłɑɡ", "odilag")),
}
# Digits and symbols commonly substituted for letters.
_LEETSPEAK_TABLE = str.maketrans("0134578@$!", "oieastbasi")
_LEETSPEAK_PATTERN = re.compile("[0-9@$!]+")
# Combining accents, the soft hyphen, zero-width characters and variation selectors.
_INVISIBLE_CHARS_PATTERN = re.compile(
    r"[\xad\u0300-\u036f\u200b-\u200f\u2060-\u2064\ufe00-\ufe0f\ufeff]"
)


class _LazyFoldingTable(dict):
    """Lazily populated translation table that folds case and homoglyphs, and maps separators to spaces."""

    def __missing__(self, code: int) -> str:
        is_word_char = unicodedata.category(chr(code))[0] in "LNM"
        folded = _HOMOGLYPHS.get(chr(code), chr(code)).casefold()
        self[code] = (
            "".join(_HOMOGLYPHS.get(char, char) for char in folded).replace("l", "i")
            if is_word_char
            else " "
        )
        return self[code]


_FOLDING_TABLE = _LazyFoldingTable()


def fold(text: str | None) -> str:
    """Normalize text to lowercase words, each with a single space on either side.

    Width and style variants are normalized, and accents and invisible characters are removed. Digits
    and ``@$!`` are decoded as letters only when part of a word, so numbers and trailing punctuation
    are not misread. Since ``1``, ``!`` and uppercase ``I`` can represent either ``i`` or ``l``, both
    letters are folded to ``i``.
    """
    normalized = _INVISIBLE_CHARS_PATTERN.sub(
        "", unicodedata.normalize("NFKD", text or "")
    )
    words = (
        _LEETSPEAK_PATTERN.sub(_decode_leetspeak, normalized)
        .translate(_FOLDING_TABLE)
        .split()
    )
    return " ".join(["", *words, ""])


def _decode_leetspeak(run: re.Match) -> str:
    text = run.string
    start = run.start()
    end = run.end()
    if text[end : end + 1].isalpha():
        return run[0].translate(_LEETSPEAK_TABLE)
    if start and text[start - 1].isalpha():
        suffix = run[0].rstrip("!")
        return (suffix if len(suffix) <= 2 else suffix.rstrip("@$")).translate(
            _LEETSPEAK_TABLE
        )
    return run[0]
