"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<name>.sql`` file computes the query of that name over the raw tables,
registered as views under their table names. A ``{clean_lines}`` placeholder
stands for the body of ``clean_lines.sql``, and likewise ``{rfm_table}`` and
``{cluster_features}``. The test suite runs these in DuckDB and compares them
with the Spark results.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


_PARTS = ["clean_lines", "kept_lines", "rfm_table", "cluster_features", "funnel_from_events", "funnel_estimate", "products_bought_together",
          "upsert_customer_ledger", "abandoned_carts"]


def load(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text()
    for part in _PARTS:
        marker = "{" + part + "}"
        if marker in text and part != name:
            text = text.replace(marker, load(part))
    return text
