"""Small input tables that exercise each job's rules, with manually computed expected results.

Each table is a header line followed by one line per row. Omitted columns and ``-`` values are null.
Dates and timestamps default to 2024 unless they include a year.
"""

from __future__ import annotations

import shlex
from datetime import datetime
from decimal import Decimal

from pyspark.sql.types import StructType

from reconkit.schemas import SCHEMAS
from tests.support import write_tables


def _parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text if text[:4].isdigit() else f"2024-{text}")


_PARSERS = {
    "string": str,
    "integer": int,
    "long": int,
    "double": float,
    "decimal": Decimal,
    "boolean": {"yes": True, "no": False}.__getitem__,
    "date": lambda text: _parse_timestamp(text).date(),
    "timestamp_ntz": _parse_timestamp,
}


def parse_table(text: str, schema: StructType) -> list[dict]:
    columns, *rows = map(shlex.split, text.strip().splitlines())
    parsers = [_PARSERS[schema[name].dataType.typeName()] for name in columns]
    cells = (zip(columns, parsers, row, strict=True) for row in rows)
    return [
        {key: None if cell == "-" else parse(cell) for key, parse, cell in row}
        for row in cells
    ]


def write_text_tables(data_dir, **text_tables: str) -> str:
    tables = {
        name: parse_table(text, SCHEMAS[name]) for name, text in text_tables.items()
    }
    return write_tables(data_dir, **tables)


COMMODITIES = """
    commodity_code commodity_name lot_size currency
    CU             COPPER         4        USD
    SN             TIN            0        GBP
    ZN             ZINC           -        -
"""

MIGRATION = {
    "commodity_ref": COMMODITIES,
    "oracle_trades": """
        trade_id commodity commodity_code amount direction desk_id trade_date loaded_at
        1        COPPER    CU             100.10 BUY       A       01-01      01-01T09:00
        1        COPPER    CU             100.10 BUY       A       01-01      01-01T09:00
        2        Tin       SN             -20    SELL      A       01-01      01-01T10:00
        3        COPPER    cu             30     buy       -       01-02      01-02T09:00
        4        -         -              -      -         A       -          01-02T09:00
    """,
    "sqlserver_trades": """
        trade_id commodity commodity_code amount direction desk_id trade_date loaded_at
        1        COPPER    CU             100    BUY       A       01-01      01-01T09:30
        1        COPPER    CU             100.10 BUY       A       01-01      01-01T09:30
        1        COPPER    CU             100    BUY       A       01-01      01-01T11:00
        2        TIN       SN             -      SELL      A       01-01      01-03T10:00
        4        -         -              -      -         A       -          -
        -        COPPER    CU             7      BUY       A       01-02      01-02T09:00
        -        COPPER    CU             7      BUY       A       01-02      01-02T09:00
    """,
}
EXPECTED_MIGRATION = {
    "amount_mismatches_null_safe": """
        trade_id oracle_amount sqlserver_amount difference
        1        100.10        100              0.10
        1        100.10        100              0.10
        2        -20           -                -
    """,
    "largest_mismatches": """
        place trade_id oracle_amount sqlserver_amount difference
        1     1        100.10        100              0.10
    """,
    "column_differences": """
        trade_id column_name oracle_value sqlserver_value
        1        amount      100.10       100.00
        2        commodity   Tin          TIN
        2        amount      -20.00       -
    """,
    "daily_control_totals": """
        trade_date oracle_rows sqlserver_rows oracle_total sqlserver_total status
        01-01      3           4              180.20       300.10          FAIL
        01-02      1           2              30           14              FAIL
        -          1           1              0            0               PASS
    """,
    "break_rollup": """
        grain          desk_id commodity_code source_rows missing_rows mismatched_rows broken_amount
        DESK_COMMODITY A       CU             2           0            2               200.20
        DESK_COMMODITY A       SN             1           0            0               0
        DESK_COMMODITY -       cu             1           1            0               30
        DESK_COMMODITY A       -              1           0            0               0
        DESK           A       -              4           0            2               200.20
        DESK           -       -              1           1            0               30
        COMMODITY      -       CU             2           0            2               200.20
        COMMODITY      -       SN             1           0            0               0
        COMMODITY      -       cu             1           1            0               30
        COMMODITY      -       -              1           0            0               0
        TOTAL          -       -              5           1            2               230.20
    """,
    "load_lag_by_day": """
        load_date trade_count median_seconds p95_seconds max_seconds late_trades
        01-01     2           1800           172800      172800      1
    """,
    "duplicate_trade_ids": """
        trade_id occurrence_count
        1        3
        -        2
    """,
    "removed_duplicate_loads": """
        trade_id amount loaded_at   is_later_load
        1        100.10 01-01T09:30 no
        1        100    01-01T11:00 yes
        -        7      01-02T09:00 no
    """,
    "later_reloads": """
        trade_id amount loaded_at
        1        100    01-01T11:00
    """,
    "dedup_summary": """
        original_rows deduped_rows removed_rows duplicated_ids most_copies
        7             4            3            2              3
    """,
    "cleaned_enriched_trades": """
        trade_id commodity_name amount currency trade_value_lots
        1        COPPER         100.10 USD      25.03
        2        TIN            -20    GBP      -
        3        -              30     -        -
    """,
    "cleaned_trade_breaks": """
        break_type trade_id commodity_name oracle_amount sqlserver_amount variance
        MISMATCH   1        COPPER         100.10        100              0.10
        MISMATCH   1        COPPER         100.10        100              0.10
        MISSING    3        -              30            -                -
    """,
    "unmatched_commodity_trades": """
        trade_id commodity_code
        3        cu
        4        -
    """,
    "approx_missing_screen": """
        trade_id source_rows
        3        1
    """,
    # The SHA-256 digests of 4, 1 and 2 begin with 4b, 6b and d4.
    "audit_sample": """
        desk_id draw_no trade_id desk_trades in_target
        A       1       4        3           yes
        A       2       1        3           yes
        A       3       2        3           yes
        -       1       3        1           no
    """,
    "failed_row_counts": """
        table_name oracle_rows sqlserver_rows difference
        trades     5           7              -2
    """,
    "quality_rule_report": """
        rule_name         checked_rows failed_rows status
        amount_present    5            1           FAIL
        date_present      5            1           FAIL
        direction_known   5            2           FAIL
        commodity_upper   5            1           FAIL
        code_in_reference 5            2           FAIL
        id_unique         5            2           FAIL
    """,
    "stream_hourly_load_monitor": """
        hour_start  row_count incomplete_rows unmatched_rows total_amount
        01-01T09:00 2         0               0              200.10
        01-01T11:00 1         0               0              100
        01-02T09:00 2         2               0              14
        01-03T10:00 1         1               0              0
    """,
}

BOOK = {
    "oracle_trades": """
        trade_id commodity commodity_code desk_id amount direction trade_date
        1        COPPER    CU             A       50000  BUY       01-01
        2        COPPER    CU             A       10     BUY       01-02
        3        COPPER    CU             A       -      BUY       01-03
        4        COPPER    CU             A       10     -         01-05
        5        COPPER    CU             A       1      BUY       01-08
        6        COPPER    CU             -       60000  SELL      -
    """,
    "sqlserver_trades": """
        commodity_code desk_id amount direction
        CU             A       50000  BUY
        CU             -       60000  BUY
        SN             A       5      SELL
    """,
}
EXPECTED_BOOK = {
    "net_positions_by_desk": """
        desk_id gross_buy gross_sell net_position status
        A       50011     0          50001        BREACHED
        -       0         60000      -60000       OK
    """,
    "running_positions": """
        trade_date day_net running_net status
        01-01      50000   50000       OK
        01-02      10      50010       BREACHED
        01-03      0       50010       BREACHED
        01-05      -10     50000       OK
        01-08      1       50001       BREACHED
    """,
    "limit_breach_episodes": """
        started_on cleared_on trading_days peak_net peak_on
        01-02      01-05      2            50010    01-02
        01-08      -          1            50001    01-08
    """,
    "position_impact_of_migration": """
        commodity_code desk_id oracle_net sqlserver_net net_shift effect
        CU             A       50001      50000         -1        BREACH_HIDDEN
        CU             -       -60000     60000         120000    FALSE_BREACH
        SN             A       0          -5            -5        NONE
    """,
}

FAULTS = {
    "oracle_trades": """
        trade_id amount
        1        5
        2        5
        3        5.99
        4        5
        5        5
        16       -
        300      8
        301      9
    """,
    "sqlserver_trades": """
        trade_id amount
        1        -5
        2        0.05
        3        5
        4        6
        5        6
        5        6
        16       -
        300      9
        301      8
    """,
    "trade_history": """
        trade_id amount
        1        -5
        4        6
    """,
}
EXPECTED_FAULTS = {
    "mismatch_causes": """
        trade_id cause
        1        SIGN
        2        SCALE
        3        CENTS_LOST
        4        OTHER_VERSION
        5        UNEXPLAINED
        300      UNEXPLAINED
        301      UNEXPLAINED
    """,
    "locate_differing_id_blocks": """
        block_size block_start oracle_rows sqlserver_rows
        65536      0           8           9
        4096       0           8           9
        256        0           6           7
        256        256         2           2
        16         0           5           6
        16         288         2           2
    """,
}

REKEYED = {
    "oracle_trades": """
        trade_id commodity_code direction desk_id trade_date amount
        1        CU             BUY       A       01-01      10
        2        CU             BUY       A       01-01      12
        3        CU             BUY       -       01-01      13
        4        SN             BUY       A       01-01      5
    """,
    "sqlserver_trades": """
        trade_id commodity_code direction desk_id trade_date amount
        11       CU             BUY       A       01-01      11
        12       CU             BUY       A       01-01      14
        13       CU             BUY       -       01-01      13
        -        CU             BUY       A       01-01      63.01
        14       SN             BUY       A       01-01      7
        15       SN             BUY       A       01-01      900
    """,
}
EXPECTED_REKEYED = {
    "match_rekeyed_trades": """
        oracle_trade_id sqlserver_trade_id difference
        1               11                 1
        4               14                 2
    """,
    "amount_outliers": """
        trade_id commodity_code amount median_amount median_deviation
        -        CU             63.01  13            1
    """,
    "amount_distribution_drift": """
        commodity_code oracle_rows sqlserver_rows max_gap
        CU             3           4              0.5
        SN             1           2              1
    """,
}

AUDIT = {
    "trade_history": """
        trade_id amount status updated_at
        1        10     NEW    2023-11-30T11:00
        1        10     NEW    2023-11-30T11:00
        1        -      OPEN   2023-11-30T12:00
        1        11     -      2023-11-30T12:00
        1        12     DONE   2023-11-30T12:01
        2        20     NEW    2023-12-01T00:00
        2        20     OPEN   2023-12-01T02:00
        3        30     NEW    -
    """,
    "oracle_trades": """
        trade_id amount status
        1        12     DONE
        2        -      OPEN
        4        40     NEW
    """,
}
EXPECTED_AUDIT = {
    "trades_as_of": """
        trade_id amount status updated_at       later_versions
        1        11     -      2023-11-30T12:00 1
    """,
    "status_transitions": """
        from_status to_status move_count trade_count mean_seconds
        NEW         OPEN      2          2           5400
        OPEN        -         1          1           0
        -           DONE      1          1           60
    """,
    "reconcile_audit_trail": """
        trade_id amount audit_amount version_count finding
        2        -      20           2             AMOUNT
        3        -      30           1             NO_TRADE
        4        40     -            0             NO_VERSIONS
    """,
}

LEGACY = {
    "commodity_ref": COMMODITIES,
    "dirty_trades": """
        trade_id commodity amount     trade_date
        1        " copper" 1.005      2024-01-31
        1        " copper" 1.005      2024-01-31
        2        Coper     (1,250.00) 31-jan-2024
        3        ZIN       N/A        " "
        4        NICKEL    2e1        -
        5        -         7          30/02/2024
    """,
}
EXPECTED_LEGACY = {
    "cleaning_step_report": """
        step_no step_name rows_after rows_removed
        0       original  6          0
        1       dedup     5          1
        2       amount    3          2
        3       date      2          1
    """,
    "recover_legacy_values": """
        trade_id amount trade_date is_usable
        1        1.01   01-31      yes
        2        -1250  01-31      yes
        3        -      -          no
        4        20     -          no
        5        7      -          no
    """,
    "suggest_commodity_names": """
        spelling row_count suggested_code distance
        COPER    1         CU             1
        ZIN      1         SN             1
        NICKEL   1         -              -
    """,
}

COUNTERPARTIES = {
    "commodity_ref": COMMODITIES,
    "oracle_trades": """
        trade_id commodity_code loaded_at
        1        CU             01-01T09:00
        1        XX             01-01T10:00
        2        XX             -
        2        CU             01-01T09:00
    """,
    "positions": """
        book_id system_name commodity_code lots market_value
        1       oracle      -              2    -
        1       oracle      -              3    -
        1       sqlserver   -              5    -
        2       oracle      CU             1    -
        2       sqlserver   CU             1    0
        3       oracle      CU             1    9
        3       sqlserver   cu             1    9
    """,
    "counterparties": """
        counterparty system_name legal_name country parent_counterparty
        A            oracle      Métaux     FR      -
        B            oracle      MÉTAUX.S   FR      A
        C            oracle      MétauxSA   FR      B
        D            oracle      Métaux     DE      D
        E            oracle      Erz        -       GONE
        F            oracle      Erz        -       E
        G            oracle      Ore        -       F
        A            sqlserver   M?taux     FR      -
        B            sqlserver   MÉT        FR      A
        C            sqlserver   MÉTAUXSA   FR      B
        D            sqlserver   "Métaux "  DE      D
        E            sqlserver   -          -       -
        F            sqlserver   Zinn       -       G
    """,
    "settlements": """
        settlement_id system_name trade_id counterparty amount currency
        1             oracle      1        A            10     USD
        2             oracle      1        C            5      USD
        3             oracle      2        D            7      USD
        4             oracle      -        -            -      USD
        5             oracle      9        G            1      -
        6             oracle      -        G            2      -
        7             sqlserver   1        A            15.01  USD
        8             sqlserver   2        D            7.02   USD
        9             sqlserver   -        -            0      USD
        10            sqlserver   9        G            1      usd
    """,
}
EXPECTED_COUNTERPARTIES = {
    "reconcile_counterparty_names": """
        counterparty damage
        A            ENCODING
        B            TRUNCATED
        C            CASE
        D            PADDING
        E            NULL_NAME
        F            OTHER
    """,
    "counterparty_group_totals": """
        ultimate_parent currency firm_count payment_count total_amount
        A               USD      2          2             15
        -               USD      1          2             7
        GONE            -        1          2             3
    """,
    "duplicate_counterparty_clusters": """
        counterparty master_counterparty cluster_size
        A            A                   3
        B            A                   3
        C            A                   3
    """,
    "reconcile_positions": """
        book_id commodity_code oracle_lots sqlserver_lots oracle_value sqlserver_value outcome
        1       -              5           5              -            -               ROW_COUNT
        2       CU             1           1              -            0               VALUES
        3       CU             1           -              9            -               MISSING
        3       cu             -           1              -            9               UNEXPECTED
    """,
    "reconcile_settlements": """
        trade_id currency oracle_total sqlserver_total outcome
        1        USD      15           15.01           REGROUPED
        2        USD      7            7.02            MISMATCH
        9        -        1            0               MISSING
        -        -        2            0               MISSING
        9        usd      0            1               UNEXPECTED
    """,
    "orphan_references": """
        system_name link_name               checked_rows orphan_rows orphan_values
        oracle      trade_commodity         4            2           1
        oracle      position_commodity      2            0           0
        oracle      settlement_trade        4            1           1
        oracle      settlement_counterparty 5            0           0
        oracle      counterparty_parent     6            1           1
        sqlserver   trade_commodity         0            0           0
        sqlserver   position_commodity      2            1           1
        sqlserver   settlement_trade        3            3           3
        sqlserver   settlement_counterparty 3            1           1
        sqlserver   counterparty_parent     4            1           1
    """,
    "migrate_related_tables": """
        table_name     source_rows duplicate_rows orphan_rows blocked_rows loaded_rows
        trades         4           2              1           0            1
        positions      4           1              0           0            3
        settlements    6           0              1           2            3
        counterparties 7           0              1           2            4
    """,
}

PAYMENTS = {
    "sqlserver_trades": """
        trade_id amount status  loaded_at
        1        10     SETTLED -
        1        99     NEW     01-01T09:00
        2        20     SETTLED -
        3        30     SETTLED -
        4        -      SETTLED -
        5        50     settled -
        -        60     SETTLED -
    """,
    "settlements": """
        settlement_id system_name trade_id amount
        1             sqlserver   1        6
        1             sqlserver   1        6
        2             sqlserver   1        -
        3             sqlserver   2        19.99
        4             oracle      3        30
    """,
}
EXPECTED_PAYMENTS = {"unsettled_trades": """
        trade_id amount payment_count paid_amount open_amount
        1        10     3             12          -2
        3        30     0             0           30
    """}

DUPLICATE_COUNTERPARTIES = {"counterparties": """
        counterparty system_name legal_name
        A            oracle      -
        A            sqlserver   -
        B            oracle      Erz
        B            sqlserver   Erz
        B            sqlserver   Erz
        C            oracle      -
        C            sqlserver   ""
    """}
EXPECTED_DUPLICATE_COUNTERPARTIES = {"unmatched_table_rows": """
        counterparty legal_name oracle_rows sqlserver_rows
        B            Erz        1           2
        C            -          1           0
        C            ""         0           1
    """}

DOCUMENTS = {
    "trades_with_json": """
        trade_id trade_ref loaded_at metadata_json
        1        T1        01-01     '{"counterparty": "OLD"}'
        1        T1        01-02     '{"counterparty": 7.10, "replaces_ref": 5}'
        2        T2        01-03     '{"counterparty": 7.1, "replaces_ref": "T1"}'
        3        T3        -         '{"counterparty":"","counterparty":null,"replaces_ref":"T2"}'
        4        T4        01-04     '{"Counterparty": "X", "replaces_ref": "T4"}'
        5        T5        01-05     '{"counterparty": "", "replaces_ref": "T0"}'
        6        T6        01-06     '{"a":1}],"items":[{"counterparty":"X"}'
        7        T7        01-07     ''
    """,
    "oracle_trades": """
        trade_id amount direction loaded_at
        1        -10    BUY       -
        1        99     BUY       01-01T09:00
        2        20     -         -
        6        30     SELL      -
        8        40     BUY       -
    """,
}
FLATTENED = """
    trade_id counterparty data_quality_flag
    1        OLD          OK
    1        7.10         OK
    2        7.1          OK
    3        -            MISSING_COUNTERPARTY
    4        -            MISSING_COUNTERPARTY
    5        ""           OK
    6        -            MISSING_COUNTERPARTY
    7        -            MISSING_COUNTERPARTY
"""
EXPECTED_DOCUMENTS = {
    "flatten_trade_metadata": FLATTENED,
    "stream_flatten_metadata": FLATTENED,
    "quoted_csv_round_trip": DOCUMENTS["trades_with_json"],
    "counterparty_exposure": """
        counterparty currency trade_count gross_amount net_amount
        7.10         -        1           10           -10
        7.1          -        1           20           -20
        -            -        2           70           10
    """,
    "missing_counterparty_issues": """
        trade_id reason
        3        MISSING_COUNTERPARTY
        4        MISSING_COUNTERPARTY
        6        MALFORMED
        7        NO_METADATA
    """,
    "metadata_key_census": """
        key_name     json_type row_count first_seen last_seen is_declared
        counterparty string    2         01-01      01-05     yes
        counterparty number    2         01-02      01-03     yes
        counterparty null      1         -          -         yes
        Counterparty string    1         01-04      01-04     no
        replaces_ref number    1         01-02      01-02     no
        replaces_ref string    4         01-03      01-05     no
    """,
    "rebooking_lineage": """
        trade_ref original_ref depth outcome
        T2        T1           1     TRACED
        T3        T1           2     TRACED
        T4        -            -     LOOP
        T5        T0           1     LOST_ORIGINAL
    """,
}

DELIVERIES = {"extract_lines": """
        file_id file_name delivered_at line_no line_text
        1       a.csv     01-01        1       AMOUNT,trade_id,note
        1       a.csv     01-01        2       '1.5,3000000000,"x,y"'
        1       a.csv     01-01        3       ''
        1       a.csv     01-01        4       1.505,2,
        1       a.csv     01-01        5       1,2
        1       a.csv     01-01        6       '1,2,"open'
        2       b.csv     01-02        1       trade_id
        2       b.csv     01-02        2       7
        3       b.csv     01-02        1       trade_id
        3       b.csv     01-02        2       7
        4       b.csv     01-01        2       7
    """}
EXPECTED_DELIVERIES = {
    "load_extract_files": """
        file_id line_no trade_id   amount status
        1       2       3000000000 1.5    -
        2       2       7          -      -
        3       2       7          -      -
    """,
    "extract_header_audit": """
        file_id extra_columns data_lines verdict
        1       note          4          DRIFTED
        2       ""            1          DRIFTED
        3       ""            1          DRIFTED
        4       ""            1          NO_HEADER
    """,
    "infer_extract_schema": """
        file_id column_no column_name filled_values inferred_type
        1       1         AMOUNT      2             double
        1       2         trade_id    2             bigint
        1       3         note        1             string
        2       1         trade_id    1             int
        3       1         trade_id    1             int
    """,
    "redelivered_files": """
        file_id line_count previous_file_id verdict   is_latest
        1       6          -                FIRST     yes
        4       1          -                FIRST     no
        2       2          4                CHANGED   no
        3       2          2                IDENTICAL yes
    """,
}

HISTORY = {
    "current_trades": """
        trade_id amount status desk_id is_current valid_from valid_to
        1        10     NEW    A       no         01-12      01-13
        1        11     NEW    A       yes        01-14      -
        2        -      NEW    A       yes        01-15      -
        3        30     NEW    A       yes        01-15      -
        3        31     NEW    A       yes        01-15      -
        4        40     NEW    A       no         01-15      01-14
    """,
    "new_trades": """
        trade_id amount status desk_id received_at
        1        12     NEW    A       01-15T09:00
        1        -      NEW    A       01-15T09:00
        2        -      NEW    B       01-15T09:00
        3        99     NEW    A       01-15T08:00
        3        31     NEW    A       01-15T09:00
        4        40     NEW    A       01-15T09:00
        -        50     NEW    A       01-15T09:00
    """,
    "settlements": """
        settlement_id system_name trade_id settlement_date
        1             oracle      1        01-12
        2             oracle      1        01-13
        3             oracle      3        01-15
        4             oracle      3        -
        5             sqlserver   1        01-12
    """,
}
EXPECTED_HISTORY = {
    "scd2_classify_changes": """
        trade_id new_amount old_amount change_type
        1        12         11         CHANGED
        2        -          -          UNCHANGED
        3        31         31         CHANGED
        4        40         -          NEW
    """,
    "scd2_change_set": """
        merge_action trade_id amount is_current valid_from valid_to
        EXPIRE       1        11     no         01-14      01-16
        EXPIRE       3        30     no         01-15      01-16
        EXPIRE       3        31     no         01-15      01-16
        INSERT       1        12     yes        01-16      -
        INSERT       3        31     yes        01-16      -
        INSERT       4        40     yes        01-16      -
    """,
    "scd2_untouched_rows": """
        trade_id amount desk_id valid_to
        1        10     A       01-13
        2        -      A       -
        4        40     A       01-14
    """,
    "scd2_merge_summary": """
        metric            value
        new_records       1
        changed_records   2
        expired_records   3
        preserved_records 3
        total_final_rows  9
    """,
    "scd2_integrity_check": """
        trade_id violation         version_count
        1        GAP               2
        3        MULTIPLE_CURRENT  2
        3        OVERLAP           2
        4        ENDS_BEFORE_START 1
    """,
    "scd2_mend_history": """
        trade_id amount is_current valid_from valid_to
        1        10     no         01-12      01-14
        1        11     yes        01-14      -
        2        -      yes        01-15      -
        3        31     yes        01-15      -
        4        40     no         01-15      01-16
    """,
    "scd2_version_at_settlement": """
        settlement_id valid_from trade_amount
        1             01-12      10
        2             -          -
        3             01-15      31
        4             -          -
    """,
    "scd2_daily_book": """
        book_date version_count total_amount
        01-12     1             10
        01-14     1             11
        01-15     4             72
        01-16     4             72
    """,
    "stream_upsert_trades": """
        trade_id amount desk_id received_at
        1        12     A       01-15T09:00
        2        -      B       01-15T09:00
        3        31     A       01-15T09:00
        4        40     A       01-15T09:00
    """,
}

DAILY_VERSIONS = {"trade_history": """
        trade_id amount status updated_at
        1        9      NEW    01-01T09:00
        1        -      NEW    01-01T17:00
        1        -      NEW    01-02T09:00
        1        5      NEW    01-04T09:00
        1        6      NEW    01-04T09:00
        1        7      NEW    -
    """}
EXPECTED_DAILY_VERSIONS = {"scd2_backfill_from_history": """
        amount is_current valid_from valid_to
        -      no         01-01      01-04
        6      yes        01-04      -
    """}

CASES = {
    job: (tables, expected)
    for tables, expected_by_job in [
        (MIGRATION, EXPECTED_MIGRATION),
        (BOOK, EXPECTED_BOOK),
        (FAULTS, EXPECTED_FAULTS),
        (REKEYED, EXPECTED_REKEYED),
        (AUDIT, EXPECTED_AUDIT),
        (LEGACY, EXPECTED_LEGACY),
        (COUNTERPARTIES, EXPECTED_COUNTERPARTIES),
        (PAYMENTS, EXPECTED_PAYMENTS),
        (DUPLICATE_COUNTERPARTIES, EXPECTED_DUPLICATE_COUNTERPARTIES),
        (DOCUMENTS, EXPECTED_DOCUMENTS),
        (DELIVERIES, EXPECTED_DELIVERIES),
        (HISTORY, EXPECTED_HISTORY),
        (DAILY_VERSIONS, EXPECTED_DAILY_VERSIONS),
    ]
    for job, expected in expected_by_job.items()
}
