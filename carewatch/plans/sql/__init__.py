"""Independent SQL statements of what some jobs return, used to test them.

Each file states one job's result in plain SQL over the extracts registered as views under their
table names, with the job's default parameters written in.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def statement(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql")) as fh:
        return fh.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
