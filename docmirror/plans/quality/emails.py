"""Jobs for violations of the unique email constraint on documents and customers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from docmirror.defaults import WATERMARK
from docmirror.functions.values import normal_email
from docmirror.operators.changes import flag_affected_customers
from docmirror.operators.components import link_by_shared_value
from docmirror.operators.keyed import union_all
from docmirror.operators.skew import skew_join
from docmirror.operators.staging import stage
from docmirror.operators.unnesting import select_document_headers
from docmirror.operators.waiting import compute_release_rounds
from docmirror.sources.collection import read_documents
from docmirror.sources.store import Store
from docmirror.sources.tables import read_table, read_tables


def conflicting_upserts(
    customers: DataFrame, orders: DataFrame, documents: DataFrame, watermark: datetime
) -> DataFrame:
    """Return one row per customer to be synced and other document that already has its email."""
    flagged = flag_affected_customers(customers, orders, watermark)
    affected = flagged.filter("_affected").drop("_affected")
    holders = select_document_headers(documents).selectExpr("_id AS holder_id", "email")
    holder_states = flagged.selectExpr(
        "id AS holder_id", "if(_affected, 'sent', 'not_sent') AS holder_state"
    )
    conflicts = skew_join(holders, affected, "email", spread="holder_id").filter(
        "holder_id != id"
    )
    return conflicts.join(holder_states, "holder_id", "left").fillna(
        {"holder_state": "no_customer"}
    )


def build_retry_schedule(customers: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the successful retry round, or the blocking document, for each unsynced email."""
    stored_emails = select_document_headers(documents).selectExpr(
        "_id AS id", "email AS holds"
    )
    pending = customers.join(stored_emails, "id", "left").filter(
        "NOT (holds <=> email)"
    )
    pending = stage(pending.selectExpr("id", "email AS wants"))
    requested_emails = pending.selectExpr("wants AS holds").distinct()
    blockers = skew_join(
        stored_emails, requested_emails, "holds", "left_semi", spread="id"
    )
    release_rounds = compute_release_rounds(blockers.join(pending, "id", "left"))
    availability = release_rounds.groupBy(col("holds").alias("wants")).agg(
        F.max("turn").alias("free_after"),
        expr("min(if(turn IS NULL, id, NULL)) AS blocked_by"),
    )
    return skew_join(pending, availability, "wants", "left", spread="id").selectExpr(
        "id AS customer_id",
        "wants AS email",
        "if(blocked_by IS NULL, coalesce(free_after, 0) + 1, NULL) AS round",
        "blocked_by",
    )


def group_linked_accounts(account_emails: DataFrame) -> DataFrame:
    """Group accounts into connected components, given ``(customer_id, email)`` rows."""
    pairs = account_emails.select(
        "customer_id", normal_email(col("email")).alias("email")
    )
    pairs = stage(pairs.distinct())
    members = stage(
        link_by_shared_value(pairs.filter("email IS NOT NULL"), "customer_id", "email")
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("group_size")
    )
    grouped = skew_join(members, groups, "component", spread="customer_id")
    accounts = pairs.groupBy("customer_id").agg(count("email").alias("emails"))
    return accounts.join(grouped, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
        "emails",
    )


def sync_email_conflicts(
    spark: SparkSession,
    data_dir: str,
    *,
    collection: str | None = None,
    target: str | None = None,
    watermark: datetime = WATERMARK,
) -> DataFrame:
    """Quarantine upserts that would violate the unique email constraint and report the blockers.

    Returns one row per customer to be synced and other document with its email. Only a holder
    in state ``sent`` releases the email in the same run; one in state ``not_sent`` or
    ``no_customer`` needs a repair.
    """
    customers, orders = read_tables(spark, data_dir, "shop_customers", "shop_orders")
    documents = read_documents(spark, data_dir, collection)
    conflicts = conflicting_upserts(customers, orders, documents, watermark)
    quarantine = Store(spark, target).save("conflicting_upserts", conflicts)
    return quarantine.selectExpr(
        "id AS customer_id", "holder_id", "email", "holder_state"
    )


def retry_email_conflicts(
    spark: SparkSession, data_dir: str, *, collection: str | None = None
) -> DataFrame:
    """Compute how many retries each rejected upsert needs, and which are permanently blocked.

    An upsert succeeds once no other document has its email, which may release another email for
    the next retry. Returns each customer whose email is not synced, with the retry ``round``
    that writes it, or the document it is permanently ``blocked_by`` (e.g. in an email swap).
    """
    customers = read_table(spark, data_dir, "shop_customers")
    return build_retry_schedule(customers, read_documents(spark, data_dir, collection))


def linked_accounts(
    spark: SparkSession, data_dir: str, *, collection: str | None = None
) -> DataFrame:
    """Group accounts that share a current or past email, ignoring case and surrounding spaces.

    The unique constraint uses exact matching, so one person can have several accounts. Links are
    transitive. Returns every account with the smallest id and the size of its group.
    """
    customers, changes = read_tables(
        spark, data_dir, "shop_customers", "customer_changes"
    )
    documents = select_document_headers(read_documents(spark, data_dir, collection))
    email_sources = [
        customers.selectExpr("id AS customer_id", "email"),
        documents.selectExpr("_id AS customer_id", "email"),
        changes.select("customer_id", "email"),
    ]
    return group_linked_accounts(union_all(email_sources))
