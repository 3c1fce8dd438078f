"""Schemas and key columns for flight records and status events."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
NUMBER = DoubleType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
DATE = DateType()
INSTANT = TimestampType()


def columns(*schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``schemas``, followed by one field per keyword argument."""
    extra_fields = [
        StructField(name, data_type) for name, data_type in column_types.items()
    ]
    return StructType([field for schema in schemas for field in schema] + extra_fields)


# The columns selected from an on-time performance file, in table order, with their types after cleaning.
FLIGHT_SCHEMA = columns(
    flightdate=TEXT,
    reporting_airline=TEXT,
    tail_number=TEXT,
    flight_number_reporting_airline=TEXT,
    origin=TEXT,
    origincityname=TEXT,
    originstate=TEXT,
    dest=TEXT,
    destcityname=TEXT,
    deststate=TEXT,
    crsdeptime=TEXT,
    deptime=TEXT,
    depdelay=NUMBER,
    depdelayminutes=NUMBER,
    crsarrtime=TEXT,
    arrtime=TEXT,
    arrdelay=NUMBER,
    arrdelayminutes=NUMBER,
    crselapsedtime=NUMBER,
    actualelapsedtime=NUMBER,
    airtime=NUMBER,
    distance=NUMBER,
    cancelled=NUMBER,
    cancellationcode=TEXT,
    diverted=NUMBER,
    carrierdelay=NUMBER,
    weatherdelay=NUMBER,
    nasdelay=NUMBER,
    securitydelay=NUMBER,
    lateaircraftdelay=NUMBER,
)
FLIGHT_COLUMNS = tuple(FLIGHT_SCHEMA.names)
NUMERIC_COLUMNS = tuple(
    field.name for field in FLIGHT_SCHEMA if field.dataType == NUMBER
)

# The composite key that identifies a scheduled flight.
FLIGHT_KEY = (
    "flightdate",
    "reporting_airline",
    "flight_number_reporting_airline",
    "origin",
    "dest",
    "crsdeptime",
)
FLIGHT_NON_KEY_COLUMNS = tuple(
    name for name in FLIGHT_COLUMNS if name not in FLIGHT_KEY
)

# Maps each delay cause to its minutes column. The order breaks ties between causes with equal minutes.
CAUSE_COLUMNS = {
    "Carrier": "carrierdelay",
    "Weather": "weatherdelay",
    "NAS": "nasdelay",
    "Security": "securitydelay",
    "LateAircraft": "lateaircraftdelay",
}

RAW_FLIGHT_SCHEMA = columns(**dict.fromkeys(FLIGHT_COLUMNS, TEXT))
REVISION_METADATA_SCHEMA = columns(revision_id=LONG, delivered_at=INSTANT)
ENRICHED_FLIGHT_SCHEMA = columns(
    FLIGHT_SCHEMA,
    flightdateparsed=DATE,
    year=INT,
    month=INT,
    dayofweek=INT,
    isweekend=FLAG,
    season=TEXT,
    isdelayed=FLAG,
    delaycategory=TEXT,
    routeid=TEXT,
    primarydelayreason=TEXT,
)
MONTH_KEY = ("year", "month")
ROUTE_KEY = ("origin", "dest")

# Flight IDs are reused, so flights on the status topic are keyed by all four of these fields.
EVENT_FLIGHT_SCHEMA = columns(
    flight_id=TEXT, airline=TEXT, origin=TEXT, destination=TEXT
)
EVENT_FLIGHT_KEY = tuple(EVENT_FLIGHT_SCHEMA.names)

# The seven fields of a status message.
EVENT_SCHEMA = columns(
    EVENT_FLIGHT_SCHEMA, status=TEXT, delay_minutes=INT, event_time=INSTANT
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.names)

TOPIC_POSITION_SCHEMA = columns(topic_partition=LONG, topic_offset=LONG)
TOPIC_POSITION_COLUMNS = tuple(TOPIC_POSITION_SCHEMA.names)
TOPIC_RECORD_SCHEMA = columns(TOPIC_POSITION_SCHEMA, broker_time=INSTANT, payload=TEXT)
LIVE_EVENT_SCHEMA = columns(TOPIC_POSITION_SCHEMA, EVENT_SCHEMA)
