"""SQL statements of what each query returns, for checking the Spark jobs with DuckDB.

Each ``<name>.sql`` file in ``sql/`` states one query's result over views named after the
input tables. ``{tweets}`` and ``{ads}`` expand to shared definitions of tweets and ads.
"""

from __future__ import annotations

from importlib import resources

_SHARED = {"tweets": "_tweets.sql"}


def _read(name: str) -> str:
    return resources.files("wordmill.plans").joinpath("sql", name).read_text()


def oracle(name: str) -> str:
    """The checking SQL of query ``name``, with shared definitions expanded."""
    return expand(_read(f"{name}.sql"))


def expand(text: str) -> str:
    """Expand the shared definitions ``{tweets}`` and ``{ads}`` in a checking statement."""
    for key, file in _SHARED.items():
        marker = "{" + key + "}"
        if marker in text:
            shared = "\n".join(line for line in _read(file).splitlines() if not line.startswith("--"))
            text = text.replace(marker, shared)
    return text


def names() -> list[str]:
    """All queries that have checking SQL."""
    folder = resources.files("wordmill.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
