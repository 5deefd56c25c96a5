"""Preview every type of staff message from the loan book without sending anything."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.clock import utc_date
from pledgebook.operators import alerts, messages, offers
from pledgebook.operators.catalog import with_entry_for_inspection
from pledgebook.operators.frames import union_all
from pledgebook.plans import daily, guards, views
from pledgebook.sources.book import Book
from pledgebook.sources.inputs import (
    ASSESSMENTS,
    LANDING_LINES,
    OFFERS,
    VEHICLE_CATALOG,
)
from pledgebook.sources.scratch import materialize
from pledgebook.sources.warehouse import run_concurrently


def preview_messages(book: Book) -> DataFrame:
    """Render messages for today's alerts, deviations and digest, and for existing records.

    Existing records cover all offers, inspections of models in the green and yellow liquidity
    classes, and failed schema probes.
    """
    policy, today = book.policy, book.today
    open_loans = views.open_contracts(book).select(*daily.ALERTED_COLUMNS)
    loans, floor_prices = run_concurrently(
        book.spark, materialize, [open_loans, views.get_floor_prices(book)]
    )
    due_alerts = materialize(alerts.get_due_alerts(loans, today, today, policy))
    current_offers = offers.get_current_offers(
        book.read(OFFERS), "offer_date", "offer_amount", "buyer_contact"
    )
    inspections = with_entry_for_inspection(
        book.read(ASSESSMENTS).dropDuplicates(["assessment_id"]),
        book.read(VEHICLE_CATALOG),
    ).filter(F.col("liquidity_class").isin("green", "yellow"))
    inspections = inspections.withColumn("event_date", utc_date("created_at"))

    message_dfs = [
        messages.render_alerts(views.with_alert_facts(book, due_alerts), policy),
        messages.render_offers(
            offers.route_offers(current_offers, floor_prices), policy
        ),
        messages.render_inspections(inspections, policy),
        messages.render_digest(
            daily.compute_digest_metrics(book, loans), F.lit(today), policy
        ),
        messages.render_deviations(daily.find_daily_deviations(book, loans), policy),
    ]
    if book.settings.landing_dir or book.has(LANDING_LINES):
        failed_probes = guards.summarize_failed_probes(
            guards.find_probe_differences(book)
        )
        message_dfs.append(guards.build_stop_alerts(book, failed_probes))
    return union_all(message_dfs)
