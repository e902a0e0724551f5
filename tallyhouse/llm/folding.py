"""Normalize obfuscated spellings used to evade abusive-language filters."""

import re
import string
import unicodedata

# Map Cyrillic and Greek homoglyphs to their Latin equivalents.
_HOMOGLYPHS = str.maketrans(
    "АВЕКМНОРСТУХЅІЈавекмнорстухѕіјһӏԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧαβεηικνορτυχωıɡ",
    "ABEKMHOPCTYXSIJabekmhopctyxsijhldqwABEZHIKMNOPTYXabenikvoptuxwig",
)
# Leetspeak digits and symbols, mapped to the letters they replace.
_LEET_DIGITS = {"0": "o", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g"}
_LEET_SYMBOLS = {b"@": b"a", b"$": b"s", b"!": b"i"}
# "1" can mean "i" or "l", so it is left for the matcher to resolve.
I_OR_L = "1"

_SEPARATORS = string.punctuation + "".join(map(chr, range(32)))
_ASCII_FOLD_TABLE = bytes.maketrans(
    ("".join(_LEET_DIGITS) + _SEPARATORS).encode(),
    ("".join(_LEET_DIGITS.values()) + " " * len(_SEPARATORS)).encode(),
)
_SYMBOL_IN_WORD = re.compile(rb"[@$!](?=[@$]?[a-z0-9])(?<![^a-z0-9]!)")
_UNCOMMON_CHAR_PATTERN = re.compile(r"[^\x00-\x7fÀ-ÖØ-öø-ÿ]")


def fold(text: str) -> str:
    """Normalize a text to lowercase words separated by single spaces.

    Homoglyphs, styled letters and leetspeak digits are mapped to Latin letters, and invisible
    characters are removed. A symbol is treated as a letter only if the word continues after it.
    Accents are preserved because they distinguish words in many languages.
    """
    if _UNCOMMON_CHAR_PATTERN.search(text):
        text = unicodedata.normalize("NFKC", text).translate(_HOMOGLYPHS)
        text = _UNCOMMON_CHAR_PATTERN.sub(_fold_uncommon_char, text)
    normalized = _SYMBOL_IN_WORD.sub(
        lambda match: _LEET_SYMBOLS[match[0]], b" " + text.lower().encode()
    )
    return b" ".join(normalized.translate(_ASCII_FOLD_TABLE).split()).decode()


def _fold_uncommon_char(character: re.Match) -> str:
    if unicodedata.category(character[0]) in ("Cf", "Mn", "Mc"):
        return ""
    return character[0] if character[0].isalnum() else " "
