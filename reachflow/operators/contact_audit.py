"""Messages that should not have been sent, judged at the time they were."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachflow.functions.dates import utc_date
from reachflow.operators.outcomes import distinct_messages

SUPPRESSED, NO_CONSENT, DND = "suppressed", "no_consent", "dnd"
ALWAYS = "0001-01-01 00:00:00"


def contact_audit(deliveries: DataFrame, config: DataFrame, profiles: DataFrame, suppressions: DataFrame) -> DataFrame:
    """One row per message and breach; messages without a breach are absent.

    * ``suppressed``: the renter was on the suppression list when the message
      was accepted.  An entry without a date counts as always there.
    * ``no_consent``: no profile row of the renter consents to the campaign's
      channel (email, else SMS); a renter without a profile has not consented.
    * ``dnd``: every profile row asks not to be disturbed on the run date.

    Profiles and suppressions are first reduced to one row per renter, so
    repeated rows change nothing and each message is joined once.
    """
    # Without a do-not-disturb date a row permits messages on every day.
    quiet_until = F.coalesce(utc_date("dnd_until"), F.lit(ALWAYS).cast("date"))
    permissions = profiles.groupBy("renter_id").agg(
        F.coalesce(F.max("sms_consent"), F.lit(False)).alias("sms"),
        F.coalesce(F.max("email_consent"), F.lit(False)).alias("email"),
        F.min(quiet_until).alias("quiet_until"),
    )
    since = suppressions.groupBy("renter_id").agg(
        F.min(F.coalesce("suppressed_at", F.lit(ALWAYS).cast("timestamp"))).alias("suppressed_since")
    )
    messages = distinct_messages(deliveries).select("message_id", "campaign_id", "run_date", "renter_id", "accepted_at")
    joined = (
        messages.join(config.select("campaign_id", "channel"), "campaign_id", "left")
        .join(permissions, "renter_id", "left")
        .join(since, "renter_id", "left")
    )
    by_email = F.coalesce(F.col("channel") == "email", F.lit(False))
    consented = F.coalesce(F.when(by_email, F.col("email")).otherwise(F.col("sms")), F.lit(False))
    breaches = F.array(
        F.when(F.col("suppressed_since") <= F.col("accepted_at"), SUPPRESSED),
        F.when(~consented, NO_CONSENT),
        F.when(F.col("quiet_until") >= F.col("run_date"), DND),
    )
    return joined.select(
        "message_id", "campaign_id", "run_date", "renter_id", F.explode(F.array_compact(breaches)).alias("breach")
    )
