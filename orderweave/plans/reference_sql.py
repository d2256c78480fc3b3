"""Reference SQL of the jobs, written for DuckDB over the tables registered as views.

Each ``NAME.sql`` file in this folder states in plain SQL what the job of the
same name returns.  The files serve as tests of the Spark jobs, never as
their implementation.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of job name to its reference SQL text.

    A file may use another job's result as a subquery by writing
    ``{{name}}``; the other file's text is put in its place.
    """
    raw = {}
    for entry in resources.files("orderweave.plans").iterdir():
        if entry.name.endswith(".sql"):
            raw[entry.name[:-4]] = entry.read_text(encoding="utf-8")

    def expand(text: str) -> str:
        for name, body in raw.items():
            marker = "{{" + name + "}}"
            if marker in text:
                text = text.replace(marker, expand(body))
        return text

    return {name: expand(raw[name]) for name in sorted(raw)}
