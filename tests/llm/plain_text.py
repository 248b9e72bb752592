"""Plain Python versions of the word rules."""

import re

EMPTY = object()  # the end token


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)
