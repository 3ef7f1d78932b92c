"""What single vehicles report over time: their current state and operating periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE_COLUMNS = {
    "country": "string", "modelName": "string", "engineRPM": "double", "vehicleSpeed": "double",
    "internalBatteryVoltage": "double", "XAccelerometer": "double",
}
#: Each column keeps the time of its own latest value.
STATE_SCHEMA = "deviceID string, last_seen timestamp, " + ", ".join(
    f"{name} struct<at: timestamp, value: {kind}>" for name, kind in STATE_COLUMNS.items())


def latest_values(rows: DataFrame) -> DataFrame:
    """One state per device from any number of states of it.

    Of each column, the value with the latest time counts, and of values with one
    time the greatest.  So neither the order nor the number of times that a state
    is given matters.
    """
    return rows.groupBy("deviceID").agg(
        F.max("last_seen").alias("last_seen"), *[F.max(name).alias(name) for name in STATE_COLUMNS])


def device_states(silver: DataFrame) -> DataFrame:
    """The state that the readings of each device leave; rows without a device are left out."""
    known = silver.where("deviceID is not null")
    return latest_values(known.select("deviceID", F.col("enqueuedTime").alias("last_seen"), *[
        F.when(F.col(name).isNotNull(), F.struct(F.col("enqueuedTime").alias("at"), F.col(name).alias("value"))).alias(name)
        for name in STATE_COLUMNS]))


def state_values(states: DataFrame) -> DataFrame:
    """States without the times of single columns."""
    return states.select("deviceID", "last_seen", *[F.col(f"{name}.value").alias(name) for name in STATE_COLUMNS])


def operating_periods(silver: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Each device's readings in periods that are ``gap`` or more apart.

    Readings within one slot of length ``gap`` always belong to one period.  They are
    added up first, wherever they lie, so only a device's slots meet in one task:
    their number follows the time covered, not the number of readings.
    """
    length = F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"interval {gap}"))
    micros = F.unix_micros("enqueuedTime")
    slots = (silver.where("deviceID is not null").groupBy("deviceID", (micros - F.pmod(micros, length)).alias("slot")).agg(
        F.min(micros).alias("first"), F.max(micros).alias("last"), F.count("*").alias("readings"),
        F.sum("engineRPM").alias("rpm"), F.count("engineRPM").alias("rpms"),
        F.max("vehicleSpeed").alias("speed"), F.min("internalBatteryVoltage").alias("voltage")))
    ordered = Window.partitionBy("deviceID").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(ordered) >= length, F.lit(True)).cast("int")
    numbered = slots.withColumn("begins", begins).withColumn("period", F.sum("begins").over(ordered))
    return numbered.groupBy("deviceID", "period").agg(
        F.timestamp_micros(F.min("first")).alias("period_start"), F.timestamp_micros(F.max("last")).alias("period_end"),
        F.sum("readings").alias("readings"),
        (F.sum("rpm") / F.nullif(F.sum("rpms"), F.lit(0))).alias("avg_engineRPM"),
        F.max("speed").alias("max_vehicleSpeed"), F.min("voltage").alias("min_internalBatteryVoltage")).drop("period")


def event_context(readings: DataFrame, event_type: str = "fault code", lookback: str = "30 minutes") -> DataFrame:
    """Every event of a type with its device's readings in the time before, and the event before it.

    ``readings`` has ``partition, sequenceNumber, event_type`` beside silver's columns, each
    message once.  Time is cut into slots of length ``lookback``: what lies before an event
    is the end of one slot and the start of the next.  Running totals give both parts, so
    a task sorts one slot of a device, and the work doesn't grow with the readings per event.
    """
    length = F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"interval {lookback}"))
    event = F.coalesce(F.col("event_type") == event_type, F.lit(False))
    keys = ["partition", "sequenceNumber", "deviceID", "enqueuedTime"]
    # An event stands in its own slot, and again as a mark one length earlier.
    rows = (readings.where("deviceID is not null")
            .select(*keys, "engineRPM", "vehicleSpeed", "internalBatteryVoltage", event.alias("event"),
                    F.explode(F.when(event, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))).alias("mark"))
            .withColumn("at", F.unix_micros("enqueuedTime") - F.when(F.col("mark"), length).otherwise(0))
            .withColumn("slot", F.col("at") - F.pmod("at", length)))
    slot = Window.partitionBy("deviceID", "slot")
    start = slot.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    end = slot.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0)

    def measured(column: str):
        return F.when(~F.col("mark"), F.col(column))

    totals = {
        "readings": F.count(F.when(~F.col("mark"), 1)), "rpm": F.sum(measured("engineRPM")), "rpms": F.count(measured("engineRPM")),
        "speed": F.max(measured("vehicleSpeed")), "voltage": F.min(measured("internalBatteryVoltage")),
    }
    happened = F.when(F.col("event") & ~F.col("mark"), F.col("at"))
    parts = rows.select(*keys, "event", "mark", "slot", F.max(happened).over(start).alias("previous"), *[
        F.when(F.col("mark"), total.over(end)).otherwise(total.over(start)).alias(name) for name, total in totals.items()])
    events = parts.where("event").groupBy(*keys).agg(
        F.sum("readings").alias("readings"), (F.sum("rpm") / F.nullif(F.sum("rpms"), F.lit(0))).alias("avg_engineRPM"),
        F.max("speed").alias("max_vehicleSpeed"), F.min("voltage").alias("min_internalBatteryVoltage"),
        F.max(F.when(~F.col("mark"), F.col("previous"))).alias("previous"), F.max("slot").alias("slot"))
    earlier = Window.partitionBy("deviceID").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (rows.where("event and not mark").groupBy("deviceID", "slot").agg(F.max("at").alias("last"))
             .select("deviceID", "slot", F.max("last").over(earlier).alias("in_earlier_slot")))
    return events.join(slots, ["deviceID", "slot"]).select(
        *keys, "readings", "avg_engineRPM", "max_vehicleSpeed", "min_internalBatteryVoltage",
        F.timestamp_micros(F.coalesce("previous", "in_earlier_slot")).alias("previous_fault"))
