"""Generate a small marketplace dataset covering the edge cases the table schemas allow.

All data is synthetic, including the deliberately corrupted lines and JSON. It contains nulls
throughout, duplicates, ties, hot keys, cycles, negative ids, fractional seconds, timestamps on the
boundaries of every time window, and timestamps in the daylight saving gap of the test time zone.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TABLE_SCHEMAS = {
    "order_items": "id:long order_id:long buyer_id:long shop_id:long product_id:long product_name "
    "category fee:long unit_price:long discount:long ship_fee:int sku_attrs coupon_code "
    "pay_type:int device quantity:int deal_type status:int buyer_note carrier paid_at:time "
    "created_at:time",
    "shop_orders": "id:long fee:long created_at:time buyer_id:long shop_id:long status:int "
    "pay_type:int device extra_json",
    "order_pays": "id:long order_id:long gateway amount:long paid_at:time received_at:time",
    "shop_users": "id:long nickname email mobile user_kind:int tags status:int created_at:time "
    "updated_at:time",
    "user_profiles": "id:long user_id:long display_name gender:int birth_year:int province city "
    "district street postcode phone avatar bio points:int channel:int created_at:time",
    "register_refs": "id:long inviter_id:long inviter_name invitee_id:long invitee_contact "
    "ref_code campaign greeting reward:int status:int ref_type:int device landing_url "
    "created_at:time updated_at:time",
    "job_runs": "run_id:long job_path job_id sum_for sql_text started_at:time finished_at:time "
    "error_text",
    "job_results": "run_id:long job_id datetime rowid result written_at:time ttl:int",
}
TABLE_BY_EXPORT = {
    "order_item_lines": "order_items",
    "register_ref_lines": "register_refs",
    "user_lines": "shop_users",
    "user_profile_lines": "user_profiles",
}
TABLE_SCHEMAS |= dict.fromkeys(TABLE_BY_EXPORT, "line_no:long line")

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "plain",
        "Plain",
        "a,b",
        ",",
        "\\",
        "\\\\",
        "\\,",
        "\\N",
        "\\\\b",
        "\\\\c",
        "\\c",
    ),
    *(
        'say "hi"',
        "tab\there",
        "two\nlines",
        "\n\n",
        "end\\\n",
        "cr\r",
        "cr\r\nlf",
        "\x01\x1f",
    ),
    *("zöbré 禾岚 🎁", "\u2028", "\\" * 71 + ",x", "long," * 300),
]
_ORDER_EXTRAS = [
    *(
        '{"source":"mail","tags":["a","b","a"]}',
        '{"source":"Mail","tags":["\\u0061",""]}',
    ),
    *(
        ' {"tags" : ["a", 1, null, ["b"], {"c":"d"}, true]} ',
        '{"source":7,"tags":["7"]}',
    ),
    *(
        '{"source":"feed","tags":"[\\"a\\"]"}',
        '{"Source":"x","Tags":["a"]}',
        '{"tags":[]}',
    ),
    *(
        '{"t\\u0061gs":["e"],"source":{"a":[1]}}',
        '{"gift":1,"gift":2,"tags":["twice"]}',
    ),
    *(
        '{"source":"cut","tags":["a"]',
        '{"tags":["a"]} x',
        '{"tags":["a"]},{"tags":["b"]}',
    ),
    *(
        '[{"tags":["a"]}]',
        "{'tags':['a']}",
        '{"x":"\\q","tags":["a"]}',
        "null",
        "",
        "[]",
    ),
    *('{"source":"\\q","tags":["a"]}', '{"tags":["a"]}]}', '{"tags":{"a":["b"]}}'),
]
_RESULT_PAYLOADS = [
    *('{"label":"a","n":1,"fee":-5}', '{"label":"\\u0061","n":2}'),
    '{"label":"A","fee":5000000000}',
    *(
        '{"label":1,"n":"2","fee":3.0}',
        '{"label":null,"n":1e2,"fee":99999999999999999999}',
        "{}",
    ),
    *(
        '{"Label":"a","N":4}',
        '{"label":"","n":[1]}',
        '{"label":"cut","n":1',
        '{"n":1} x',
        "[1]",
    ),
    *(
        '{"error":"Timeout: a: b"}',
        '{"error":" Timeout"}',
        '{"error":"Time\\u006fut\\u003a x"}',
    ),
    *('{"error":":"}', '{"error":5}', '{"error":"Lost: x"', '"text"', "7", "null", ""),
]
_EMAILS = [
    "a@X.example",
    " b@x.example ",
    "c@d@x.example",
    "@x.example",
    "e@",
    "f",
    "",
    "g@ü.test",
]
_EMAILS += ["\th@x.example\n", " @ ", "i @ x.example"]
_JOB_IDS = ["1", "1", "1", "01", "a", "A", "a/b=c", " ", "", "禾岚", "..", "%2F"]
_REQUESTED_DATES = [
    "2015-03-10",
    "2015-03-08",
    "2014-12-25",
    "2015-3-10",
    " 2015-03-10",
    "2015-02-30",
]
_REQUESTED_DATES += [
    "0000-01-01",
    "2015-03-10 00:00:00",
    "2015-03-10\n",
    "",
    "20150310",
]
_EDGE_CASE_FIELDS = [
    "",
    "\\N",
    "x",
    "1.0",
    "1e2",
    " 7 ",
    "+7",
    "007",
    "-0",
    "\t7",
    "\\7",
    "７",
    "- 7",
]
_EDGE_CASE_FIELDS += [
    "2147483648",
    "9223372036854775808",
    "2015-3-10 10:00:00",
    "2015-02-30",
    "7\r",
]
_EDGE_CASE_FIELDS += [
    "0000-01-01",
    "2015-03-10",
    "2015-03-10T10:00",
    " 2015-03-10",
    "2015\\-03-10\\ x",
]

_BASE_TIMESTAMPS = [
    datetime(2014, 12, 31, 23, 59, 59),
    datetime(2015, 2, 1),
    datetime(2015, 3, 1),
]
_BASE_TIMESTAMPS += [
    datetime(2015, 3, 8, 2, 30),
    datetime(2015, 3, 10),
    datetime(2015, 3, 31, 23, 45),
]
_OFFSET_SECONDS = [
    0,
    0,
    0,
    0.000001,
    -0.000001,
    0.5,
    59,
    1800,
    1800.000001,
    3600,
    86400,
    86400.5,
    604800,
]

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "time": pa.timestamp("us"),
    "": pa.string(),
}


def write_table(folder: Path, name: str, rows: list[dict]) -> None:
    """Write ``<name>.parquet``. Columns missing from a row are null."""
    columns = (column.partition(":") for column in TABLE_SCHEMAS[name].split())
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, _, dtype in columns])
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


def write_marketplace(folder: Path, size: int, seed: int = 1) -> Path:
    """Write all tables, each with about ``size`` rows."""
    generator = _MarketplaceGenerator(random.Random(seed), size)
    for name in TABLE_SCHEMAS:
        rows = (
            generator.lines(TABLE_BY_EXPORT[name])
            if name in TABLE_BY_EXPORT
            else generator.rows(name)
        )
        write_table(folder, name, rows)
    return folder


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def item_line(
    item: int, order: int, fee: object, status: int, day: int, quantity: int = 1
) -> str:
    """Build an order item export line. Here and below, ``day`` is a day in March 2015."""
    values = {
        "id": item,
        "order_id": order,
        "fee": fee,
        "status": status,
        "quantity": quantity,
    }
    return _make_export_line("order_items", day, product_name="cup, large", **values)


def invitation_line(ref_type: object, status: int, day: int) -> str:
    return _make_export_line(
        "register_refs", day, ref_type=ref_type, status=status, greeting="hi, you"
    )


def user_line(user: int, status: int, day: int) -> str:
    return _make_export_line("shop_users", day, id=user, status=status, tags="a,b")


def profile_line(profile: int, user: int, channel: int) -> str:
    return _make_export_line(
        "user_profiles", 1, id=profile, user_id=user, channel=channel, bio="ends in \\"
    )


def _make_export_line(table: str, day: int, **values: object) -> str:
    return ",".join(
        _encode_fields(table, {"created_at": datetime(2015, 3, day, 12), **values})
    )


def _encode_fields(table: str, row: dict) -> list[str]:
    fields = []
    for column in TABLE_SCHEMAS[table].split():
        value = row.get(column.partition(":")[0])
        if isinstance(value, datetime):
            value = value.replace(microsecond=0)
        escaped = "".join(
            "\\" + char if char in "\\,\n" else char for char in str(value)
        )
        fields.append("\\N" if value is None else escaped)
    return fields


class _MarketplaceGenerator:
    def __init__(self, rng: random.Random, size: int):
        self._chance = rng
        self._size = size

    def rows(self, table: str) -> list[dict]:
        rows = [self._row(table, index - 5) for index in range(self._size)]
        if table in ("order_pays", "job_runs", "job_results"):
            rows += rows[::7] + rows[:1] * 20
        self._chance.shuffle(rows)
        return rows

    def lines(self, table: str) -> list[dict]:
        rows = self.rows(table)
        rows += [self._row(table, row["id"]) for row in rows[::5]] + rows[::9]
        lines, line_no = [], -3
        for row in rows:
            fields = _encode_fields(table, row)
            for _ in range(self._chance.choice([0, 0, 1, 3])):
                fields[self._chance.randrange(len(fields))] = self._chance.choice(
                    _EDGE_CASE_FIELDS
                )
            text = ",".join(fields) + self._chance.choice(["", "", "", ",extra", "\\"])
            if self._chance.random() < 0.05:
                text = text[: self._chance.randrange(len(text))]
            for line in text.split("\n"):
                line_no += 1 if self._chance.random() < 0.95 else 2
                lines.append({"line_no": line_no, "line": line})
        self._chance.shuffle(lines)
        return lines

    def _row(self, table: str, row_id: int) -> dict:
        row = {}
        for column in TABLE_SCHEMAS[table].split():
            name, _, dtype = column.partition(":")
            row[name] = (
                None
                if self._chance.random() < 0.05
                else self._value(table, name, dtype)
            )
        choose = self._chance.choice
        if table == "job_runs":
            path = choose(["/sql", "/job/dealsummary", "/job/dealsummary/"])
            error = choose([None, None, "", "Lost"])
            row.update(
                run_id=row_id,
                job_path=path,
                started_at=self._moment(),
                error_text=error,
            )
        elif table == "job_results":
            failed = row_id % 4 == 0
            row.update(
                run_id=row_id if failed else self._key(self._size),
                rowid="1" if failed else f"row-{row_id}",
                job_id=choose(_JOB_IDS),
                datetime=choose(_REQUESTED_DATES),
                result=choose(_RESULT_PAYLOADS),
                written_at=self._moment(),
            )
        else:
            row["id"] = row_id * (1000 if table == "order_items" else 1)
        return row

    def _value(self, table: str, name: str, dtype: str) -> object:
        choose = self._chance.choice
        if dtype == "time":
            return self._moment()
        if name.endswith("_id") and dtype:
            key_bounds = {"shop_id": 6, "product_id": 25, "buyer_id": self._size // 2}
            order_key_bounds = (
                {"order_id": self._size // 6} if table == "order_items" else {}
            )
            return self._key((key_bounds | order_key_bounds).get(name, self._size))
        if name == "status":
            is_order_table = table in ("order_items", "shop_orders")
            return choose(
                [0, 1, 2, 3, -1, -6, -7, 9]
                if is_order_table
                else [0, 1, 1, 1, 2, 2, -1]
            )
        if name in ("fee", "amount"):
            return choose([0, -7, -5001, 1, 4999, 5000, 5001, 12345, 5_000_000_000])
        if name == "ttl":
            return choose([0, 900, 901, 86400, 2_678_400, 2_147_483_647])
        if dtype:
            return choose([-2, 1, 2, 3, 4, 5])
        values_by_column = {
            "extra_json": _ORDER_EXTRAS,
            "email": _EMAILS,
            "job_id": _JOB_IDS,
        }
        if name in values_by_column or name == "sum_for":
            return choose(values_by_column.get(name, _REQUESTED_DATES))
        return choose(
            EDGE_CASE_TEXTS if self._chance.random() < 0.25 else EDGE_CASE_TEXTS[:4]
        )

    def _key(self, upper_bound: int) -> int:
        """Return a skewed foreign key: about a third of all references share one hot key."""
        return (
            4
            if self._chance.random() < 1 / 3
            else self._chance.randrange(-2, upper_bound)
        )

    def _moment(self) -> datetime:
        days = self._chance.choice([0, 0, 0, 0, self._chance.randrange(12)])
        return self._chance.choice(_BASE_TIMESTAMPS) + timedelta(
            days, self._chance.choice(_OFFSET_SECONDS)
        )
