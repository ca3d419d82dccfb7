"""Explicit schemas for the input tables. Schema inference would need an extra data scan."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from reconkit.functions.money import MONEY_TYPE

ID = LongType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRADES = _schema(
    trade_id=ID,
    trade_ref=TEXT,
    commodity=TEXT,
    commodity_code=TEXT,
    amount=MONEY_TYPE,
    direction=TEXT,
    desk_id=TEXT,
    trade_date=DATE,
    status=TEXT,
    loaded_at=TIMESTAMP,
)

SCHEMAS = {
    "oracle_trades": TRADES,
    "sqlserver_trades": TRADES,
    "commodity_ref": _schema(
        commodity_code=TEXT, commodity_name=TEXT, lot_size=IntegerType(), currency=TEXT
    ),
    "trade_history": _schema(
        trade_id=ID,
        trade_ref=TEXT,
        amount=MONEY_TYPE,
        status=TEXT,
        updated_at=TIMESTAMP,
    ),
    "dirty_trades": _schema(
        trade_id=TEXT, commodity=TEXT, amount=TEXT, trade_date=TEXT, desk_id=TEXT
    ),
    "trades_with_json": _schema(
        trade_id=ID, trade_ref=TEXT, metadata_json=TEXT, loaded_at=DATE
    ),
    "current_trades": _schema(
        trade_id=ID,
        trade_ref=TEXT,
        amount=MONEY_TYPE,
        status=TEXT,
        desk_id=TEXT,
        is_current=BooleanType(),
        valid_from=DATE,
        valid_to=DATE,
    ),
    "new_trades": _schema(
        trade_id=ID,
        trade_ref=TEXT,
        amount=MONEY_TYPE,
        status=TEXT,
        desk_id=TEXT,
        received_at=TIMESTAMP,
    ),
    "positions": _schema(
        book_id=ID,
        system_name=TEXT,
        commodity_code=TEXT,
        position_date=DATE,
        desk_id=TEXT,
        lots=IntegerType(),
        market_value=MONEY_TYPE,
    ),
    "settlements": _schema(
        settlement_id=ID,
        system_name=TEXT,
        trade_id=ID,
        counterparty=TEXT,
        amount=MONEY_TYPE,
        currency=TEXT,
        settlement_date=DATE,
    ),
    "counterparties": _schema(
        counterparty=TEXT,
        system_name=TEXT,
        legal_name=TEXT,
        country=TEXT,
        parent_counterparty=TEXT,
    ),
    "extract_lines": _schema(
        file_id=ID,
        file_name=TEXT,
        delivered_at=TIMESTAMP,
        line_no=IntegerType(),
        line_text=TEXT,
    ),
}

# Key columns for trades and commodities, shared by all tables.
TRADE_KEY = ["trade_id"]
COMMODITY_KEY = ["commodity_code"]

# Columns that CSV inputs may omit: a single batch of changes needs no arrival timestamp.
OPTIONAL_COLUMNS = {"received_at"}

# The keys of ``metadata_json`` that are flattened into columns.
METADATA_FIELDS = ("counterparty", "settlement_date", "currency", "broker_id")
