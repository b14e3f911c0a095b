"""Publishing results as named SQL views.

A view is a stored query, not stored data: it is planned again from its
sources each time it is read, so it always reflects the current tables.
One published view may read another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from paystar.operators import cards, companies
from paystar.tables import Star


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` under ``name`` for SQL and return it."""
    df.createOrReplaceTempView(name)
    return df


def register_views(star: Star) -> dict[str, DataFrame]:
    """Publish the marketing summary, technical report, ranked payments and card status."""
    views = {
        "marketing_summary": companies.marketing_summary(star.payments, star.companies),
        "technical_report": companies.technical_report(star.payments, star.companies, star.cards, star.cardholders),
        "ranked_card_payments": cards.ranked_card_payments(star.payments),
        "card_status": cards.card_status(star.payments),
    }
    return {name: publish_view(df, name) for name, df in views.items()}
