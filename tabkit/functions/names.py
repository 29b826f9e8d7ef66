"""Column naming rules."""

from __future__ import annotations

import re

_NOT_NAME = re.compile(r"[^a-z0-9_]+")


def snake_name(name: str) -> str:
    """Lower-case ``name``, turn each run of other characters into one ``_`` and strip
    underscores at both ends: ``'rectal examination - feces'`` becomes
    ``'rectal_examination_feces'`` and ``'surgery?'`` becomes ``'surgery'``."""
    return _NOT_NAME.sub("_", name.lower()).strip("_")


def snake_names(names) -> list[str]:
    """Snake forms of ``names``; two names with the same snake form are an error."""
    out = [snake_name(n) for n in names]
    if len(set(out)) != len(out):
        raise ValueError(f"names collide in snake form: {out}")
    return out
