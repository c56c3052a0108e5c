"""A small set of input tables in which nearly every row is an edge case.

All names, addresses and malformed strings are synthetic test data.
"""

import json
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.plans.governance import DEFAULT_CALLER

NAN = float("nan")
INF = float("inf")
NOON = "2025-03-25 12:00:00"

SALE_ITEMS_JSON = [
    '[{"id":"mango","size":"Small","notes":"","cost":5},{"id":"custom","cost":"7","ingredients":["Fig","Açaí","Fig"]}]',
    '[{"id":"Custom","cost":-2.5,"ingredients":["Açaí",null,"Fig"]},{"id":"CUSTOM","cost":"free"}]',
    '[{"id":"custom","cost":true,"ingredients":"Fig"},{"id":"custom","ingredients":[]},{"cost":"NaN"},{}]',
    '[{"id":"custom","cost":"1e1","ingredients":[""]},{"id":"custom","cost":[5],"ingredients":[null]}]',
    '[{"ID":"mango","Cost":5},{"id":null,"cost":"5d","ingredients":["fig"]},{"id":"lime","cost":""}]',
    ' [ {"id" : "lime", "cost" : 0.1, "extra" : {"id": "x"}} ] ',
    '[{"id":"mango","cost":5},{"id":"li',
    '[{"id":"mango","cost":5}] and more',
    '[{"id":"mango","cost":5}],[{"id":"lime"}]',
    '{"id":"mango","cost":5}',
    "[{'id':'mango','cost':5}]",
    '[1,{"id":"mango","cost":5}]',
    '[null,{"id":"mango","cost":5}]',
    "[]",
    "null",
    "",
    None,
]
TIMESTAMPS = [
    "2025-03-20 23:59:59",
    "2025-03-21 00:00:00",
    "2031-01-01 20:59:59",
    "2024-12-01 07:00:00",
    "2024-12-01 06:59:59",
    "2025-03-15 20:59:59",
    "2025-03-15 21:00:00",
    "2024-11-05 14:30:00",
    "0001-01-01 00:00:00",
    "1582-10-10 12:00:00",
    "9999-12-31 23:59:59",
    "2025-02-30 10:00:00",
    "0000-00-00 00:00:00",
    "2025-03-25 24:00:00",
    "2025-03-25 12:00:60",
    "2025-3-25 12:00:00",
    "2025-03-25T12:00:00",
    f" {NOON}",
    f"{NOON}\n",
    f"{NOON}.0",
    "2025-03-25",
    "",
    None,
]


def _make_sale(
    sale_id,
    ts=NOON,
    batch_no=0,
    store="AVR01",
    state="COMPLETED",
    items=SALE_ITEMS_JSON[0],
    customer=7,
):
    return sale_id, store, ts, state, "CASH", items, customer, "ONLINE", batch_no


SALE_FEED = [
    *[
        _make_sale(f"basket{i}", items=items, batch_no=i % 2)
        for i, items in enumerate(SALE_ITEMS_JSON)
    ],
    *[_make_sale(f"time{i}", ts=ts, store="NKO01") for i, ts in enumerate(TIMESTAMPS)],
    *[
        _make_sale(f"store{store}", store=store, batch_no=4)
        for store in (None, "", "avr01", "AVR01 ", "XYZ99", "ÄVR01", "00123")
    ],
    *[
        _make_sale(f"state{state}", state=state, store="AVR02")
        for state in (None, "PENDING", "completed", "CANCELED")
    ],
    *[
        _make_sale(f"customer{customer}", customer=customer)
        for customer in (None, 0, -1, 2**62)
    ],
    *[_make_sale("repeated")] * 3,
    _make_sale("corrected", batch_no=1),
    _make_sale(
        "corrected",
        batch_no=7,
        store=None,
        state=None,
        items=SALE_ITEMS_JSON[5],
        customer=None,
    ),
    _make_sale(
        "amended", "2025-03-26 09:00:00", 0, items=SALE_ITEMS_JSON[5], store="NKO01"
    ),
    _make_sale("amended", batch_no=5),
    _make_sale("amended", "soon", 7),
    _make_sale("costless", "2025-01-05 13:00:00", items='[{"id":"lime"}]'),
]

STORE_LOCATIONS = [
    (key, store_id, name, None, city, "1 Example Lane", "007", "Y", None, None)
    for key, (store_id, name, city) in enumerate(
        [
            ("AVR01", "Central", "Avrindale"),
            ("AVR01", "Central", "Avrindale"),
            ("NKO01", None, None),
            ("avr01", "Lower", ""),
            ("XYZ99", "Abroad", "Elsewhere"),
            ("A1", "Never sells", "Avrindale"),
            ("", "Blank", "Avrindale"),
        ]
    )
]

SALE_FACTS = [
    *[("s1", 1, 0, NOON, "ONLINE", "CANCELED", "AVR01-1", "AVR01", 0)] * 4,
    *[("s1", 1, 1, NOON, "ONLINE", "CANCELED", "AVR01-1", "AVR01", 5)] * 2,
    ("s2", None, 2, "never", None, "CANCELED", None, None, 2),
    ("s2", 2, 2, None, None, "PENDING", None, "", 0),
    ("s3", 99, None, "2025-02-30 10:00:00", "IN-STORE", "PENDING", None, "avr01", 2),
    ("É4", 3, 99, "1999-12-31 23:59:59", "ONLINE", None, None, "NKO01", 5),
    ("Z4", 4, 4, "1999-12-31 23:59:59", "IN-STORE", "CANCELED", None, "XYZ99", 5),
]


def _make_product_change(product_id, name, ingredients, change_type, day, batch_no=0):
    return (
        product_id,
        name,
        ingredients,
        change_type,
        f"2025-03-{day:02} 12:00:00.000",
        batch_no,
    )


PRODUCT_CHANGES = [
    *[_make_product_change("mango", "Mango", '["Mango"]', "insert", 1)] * 2,
    _make_product_change("mango", "Mango Late", None, "update", 10, 5),
    _make_product_change("mango", None, '["Mango","Lime"]', "update", 20, 1),
    _make_product_change("mango", "A at noon", "broken [", "update", 25, 2),
    _make_product_change("mango", "Z at noon", "[]", "insert", 25, 3),
    _make_product_change("mango", "", None, "upsert", 27, 2),
    _make_product_change("lime", "Lime", '["Lime",null]', "update", 1, 1),
    _make_product_change("lime", "Ignored", '["x"]', "delete", 5, 5),
    _make_product_change("lime", "Lost", '["y"]', "insert", 5, 2),
    _make_product_change("lime", None, None, "update", 6),
    _make_product_change("gone", "Gone", '"text"', "insert", 1),
    _make_product_change("gone", None, None, "delete", 2),
    _make_product_change("only deleted", None, None, "delete", 2),
    _make_product_change("tied", None, '["z"]', "update", 3),
    _make_product_change("tied", "Tied", '["a"]', "update", 3, 4),
    _make_product_change("tied", "Tied", '["b"]', "DELETE", 3, 1),
    _make_product_change(None, "Nameless", None, "insert", 1),
    ("mango", "Bad time", None, "update", "2025-03-28 12:00:00", 0),
    ("mango", "No time", None, "delete", None, 0),
]


def _make_weather_body(
    temperatures, times=("2025-03-25T00:00", "2025-03-25T01:00"), **overrides
):
    hourly = {
        "time": times,
        "temperature_2m": temperatures,
        "rain": overrides.pop("rain", [0, 0.5]),
    }
    metadata = {
        "latitude": -31.5,
        "longitude": 120,
        "generationtime_ms": 1.0,
        "timezone": "Etc/GMT-10",
    }
    return json.dumps({**metadata, "hourly": hourly, **overrides})


WEATHER_RESPONSES = [
    (
        response_id,
        f"https://weather.example/{response_id}",
        status,
        body,
        (7 * response_id) % 4,
    )
    for response_id, (status, body) in enumerate(
        [
            (200, _make_weather_body([10.5, 11])),
            (200, _make_weather_body([12.25, None], rain=[None])),
            (200, _make_weather_body([1, 2, 3], generationtime_ms=None, timezone=None)),
            (200, _make_weather_body([None, None], generationtime_ms=9.5, rain=None)),
            (
                200,
                _make_weather_body(
                    [5, 6, 7, 8],
                    ["2025-03-26T00:00", "2025-03-26T00:00", "2025-03-26 01:00", None],
                ),
            ),
            (200, _make_weather_body([5, 6], latitude=None)),
            (200, _make_weather_body([5, 6], latitude="-31.5", timezone=10)),
            (200, _make_weather_body("warm", longitude=-0.5)),
            (
                200,
                _make_weather_body([20.5, "n/a", True, "3"], longitude=7).replace(
                    ", ", ",\r\n"
                ),
            ),
            (200, _make_weather_body([], [], rain=[])),
            (200, _make_weather_body([], hourly=None)),
            (200, _make_weather_body([], hourly=[1])),
            (200, _make_weather_body([1, 2])[:-9]),
            (200, _make_weather_body([1, 2]) + "}"),
            *[(200, body) for body in ("{}", "[]", "null", "", None)],
            *[(status, _make_weather_body([40, 41])) for status in (500, None)],
        ]
    )
]

INVALID_JSON_OBJECTS = [
    "",
    "   ",
    "upload failed",
    '{"id":"cut',
    '{"id":"a"}{"id":"b"}',
    '[{"id":"a"}]',
    "{'id':'a'}",
    "7",
    "null",
]

FILES = {
    ("sales_json", 0, "a b+c%20:é.json"): [
        *[
            '{"id":"s1","state":" COMPLETED ","sale_items":[{"id":"mango"},1],"customer_id":7}'
        ]
        * 2,
        '{"id":"s2","STATE":"PENDING","sale_items":"[1,2]","customer_id":"41"}',
        '{"id":17,"ts":null,"sale_items":[],"customer_id":12.50}',
        '{"id":"say \\"-0\\" 1.10","state":true,"sale_items":{},"customer_id":1e3}',
        ' { "id" : "s3" , "customer_id":-0 } ',
        *[
            f'{{"id":"resent","ts":"{NOON}","store_id":"AVR01","customer_id":{customer}}}'
            for customer in (9, 3, "1.50")
        ],
        f'{{"ID":"cased","TS":"{NOON}","STATE":"first","state":"second","customer_id":"77","store_id":"NKO01"}}',
        f'{{"id":"corrected","ts":"{NOON}","state":"PENDING","voucher":"old"}}',
        *INVALID_JSON_OBJECTS,
    ],
    ("sales_json", 3, "2025/03/_late.json"): [
        '{"id":"s4","voucher":"V1","till":{"no":4,"open":[]},"customer_id":9223372036854775808,"a.b":null}',
        '{"id":"s5","customer_id":"guest","line":"x","source_file":"y","_rescued_data":1,"Till":2,"":3}',
        "{}",
        f'{{"id":"corrected","ts":"{NOON}","batch_no":-1,"Voucher":2e1,"till":{{"Number":4.0}},"customer_id":"guest"}}',
    ],
    ("epoch_sales", 0, "epoch.json"): [
        *[
            f'{{"id":"e","state":"PENDING","ts":{ts}}}'
            for ts in (0, -1, 1742904000, 253402300799, 253402300800)
        ],
        *[
            f'{{"store_id":"AVR01","ts":{ts}}}'
            for ts in (2**63 - 1, 2**63, '"1742904000"', "1742904000.0", "null")
        ],
        *INVALID_JSON_OBJECTS,
    ],
    ("products_json", 0, "products-0.json"): [
        *['{"id":"mango","name":"Mango","ingredients":["Mango","Mango",null]}'] * 2,
        '{"id":"plain","ingredients":[],"category":null}',
        *INVALID_JSON_OBJECTS,
    ],
    ("products_json", 1, "products-1.json"): ["", "nothing usable"],
    ("products_json", 2, "products-2.json"): [
        '{"id":7,"kcal":"120","Category":"early"}'
    ],
    ("products_json", 3, "products-3.json"): [
        '{"id":"lime","category":"sour","kcal":90,"ingredients":"Lime"}',
        '{"id":"fig","kcal":12.5,"ingredients":"[\\"Fig\\"]"}',
        '{"name":"","kcal":"lots","ingredients":{"a":1}}',
    ],
    ("store_docs", 0, "docs.json"): [
        '{"owner":"Ami","zip code":"00420","fb:testid":"1","store":{"fruit":[{"type":"fig"}],"book":[{"isbn":"0-1"}],'
        '"bicycle":{"price":19,"color":null}}}',
        '{"Owner":"Ami","store":{"fruit":[null,{"type":"lime"},{}],"book":[{},{"isbn":null},{"isbn":"0-2"},3]}}',
        '{"store":{"fruit":{"type":"fig"},"book":[],"bicycle":[]}}',
        '{"store":{"book":{"isbn":"0-3"}}}',
        '{"store":null}',
        *INVALID_JSON_OBJECTS,
    ],
    ("facts_csv", 0, "facts-0.csv"): [
        "\ufeffsale_id,store_id,ts",
        *["s1,AVR01, padded "] * 2,
        "'a,b','it''s',''",
        'O\'Brien,"x",',
        "'open,AVR01,x",
        "'shut'early,AVR01,x",
        "s2,few",
        "s,too,many,",
        "",
        ",,",
    ],
    ("facts_csv", 1, "facts-1.csv"): [
        "'payment_method',surprise,sale_id",
        "CASH,?,007",
    ],
    ("facts_csv", 2, "facts-headerless.csv"): [
        None,
        "sale_id,store_id,ts",
        "s9,AVR01,x",
    ],
    ("products_csv", 0, "products.csv"): [
        "name,id,ingredients",
        "'Fig, iced',1,'[\"\"Fig\"\"]'",
        "'''',\\,'\\'",
    ],
    ("stores_csv", 0, "stores-0.csv"): [
        "id,name,email,city,hq_address,phone_number",
        'A1,First,a@shops.example,Here,"1, ""The"" Lane",007',
        "A1,Second,a@shops.example,Here,,007",
        "N1,Loses email,n@shops.example,There,2 Road,",
        "x1,Stays,x@shops.example,,3 Road,",
        ",No id,y@shops.example,,,",
    ],
    ("stores_csv", 2, "stores-a.csv"): [
        "email,id",
        ",N1",
        "old@shops.example,N2",
        "space@shops.example,A1 ",
    ],
    ("stores_csv", 2, "stores-b.csv"): ["id,email", "N2,new@shops.example"],
    ("stores_csv", 1, "stores-c.csv"): ["id,email", "N2,older@shops.example"],
    ("samples_csv", 0, "samples-0.csv"): [
        "small,large,huge,ph,picked at,almost.time,organic,flag,padded,empty",
        "007,2147483647,9223372036854775807,3,2025-01-01 00:00:00,2025-01-01 00:00:00,TRUE,1,1,",
        '-1,"2147483648",9223372036854775808,1e-3,,2025-02-30 00:00:00,false,true, 2,""',
        "too,few",
    ],
    ("samples_csv", 1, "samples-1.csv"): ["ph,name,PH", ".5,NaN,7", '1,"big" one,8'],
}

LANDING_LINES = [
    (file_name, line_no, folder, batch_no, line)
    for (folder, batch_no, file_name), lines in FILES.items()
    for line_no, line in enumerate(lines)
    if line is not None
]


def _make_flow_progress(expectations, metrics=()):
    return json.dumps(
        {
            "flow_progress": {
                "metrics": metrics,
                "data_quality": {"expectations": expectations},
            }
        }
    )


def _make_flow_definition(inputs, output, column_pairs=()):
    lineage = [{"source": source, "target": target} for source, target in column_pairs]
    return json.dumps(
        {
            "flow_definition": {
                "output_dataset": output,
                "input_datasets": inputs,
                "column_lineage": lineage,
            }
        }
    )


EMAIL_COLUMN = "core.customers.customer_email"
EXPECTATION_RESULT = {
    "name": "rule",
    "dataset": "t",
    "passed_records": 2**40,
    "failed_records": 1,
}
BASE_TIME = datetime(2025, 3, 2)

FLOW_EVENTS = [
    *[
        (
            "twice",
            BASE_TIME,
            "user_action",
            _make_flow_progress([EXPECTATION_RESULT, EXPECTATION_RESULT], {}),
        )
    ]
    * 2,
    (
        "early",
        BASE_TIME - timedelta(microseconds=1),
        "flow_definition",
        _make_flow_definition(["a"], "early", [(EMAIL_COLUMN, "early")]),
    ),
    (
        "late",
        datetime(2025, 4, 1),
        "flow_definition",
        _make_flow_definition(["a"], "late", [(EMAIL_COLUMN, "late")]),
    ),
    *[
        (f"event{i}", BASE_TIME + timedelta(hours=5 * i), "flow_progress", details)
        for i, details in enumerate(
            [
                _make_flow_definition(
                    ["a", "a", None],
                    "hidden",
                    [
                        (EMAIL_COLUMN, "x"),
                        (EMAIL_COLUMN, EMAIL_COLUMN),
                        (None, "y"),
                        (EMAIL_COLUMN, None),
                    ],
                ),
                _make_flow_definition(
                    ["hidden", "b"],
                    "b",
                    [
                        ("x", "y"),
                        ("y", EMAIL_COLUMN),
                        ("y", "core.customers.customer_lastname"),
                    ],
                ),
                _make_flow_definition(
                    ["b", "secret"], "a", [("core.customers.customer_lastname", "x")]
                ),
                _make_flow_definition(["a"], None),
                _make_flow_definition(None, "c"),
                _make_flow_definition(["a"], "cut")[:-2],
                _make_flow_progress([EXPECTATION_RESULT], None),
                _make_flow_progress(
                    [
                        {
                            **EXPECTATION_RESULT,
                            "passed_records": "3",
                            "failed_records": 1.5,
                        },
                        {"failed_records": 2**63},
                        {},
                    ],
                    {},
                ),
                *[
                    _make_flow_progress(expectations, {})
                    for expectations in ([], None, EXPECTATION_RESULT)
                ],
                "[]",
                "",
                None,
            ]
        )
    ],
]


def _make_profile(
    customer_id,
    export_no,
    country="FR",
    email="ann@mail.example",
    lastname="Lee",
    gender=0.0,
):
    return (
        customer_id,
        "02-30-2025 10:00:00",
        "",
        lastname,
        country,
        email,
        ' 1 Rue\r\n"É" ',
        gender,
        None,
        export_no,
    )


CUSTOMER_PROFILES = [
    *[_make_profile(1, 0)] * 2,
    *[_make_profile(1, export_no) for export_no in (1, 3)],
    *[
        _make_profile(2, export_no, country)
        for export_no, country in ((0, "USA"), (1, None), (4, "SPAIN"))
    ],
    *[
        _make_profile(3, export_no, lastname=name)
        for export_no, name in ((0, "Zed"), (1, None), (3, " zed"), (4, "Émile"))
    ],
    *[
        _make_profile(4, export_no, "USA", lastname=None, gender=NAN)
        for export_no in (0, 1)
    ],
    *[_make_profile(5, export_no, None) for export_no in (0, 3)],
    _make_profile(2**63 - 1, 4, " USA", gender=INF),
    *[
        _make_profile(10 + i, i % 2, ("USA", "fr")[i % 3 == 0], email)
        for i, email in enumerate(
            [None, "", "@x", "@@x", "a@", "Ann..Lee@x@y", "zoë+1_٣ ²@x", "é-😀\nz"]
        )
    ],
]

ANALYST_PERMISSIONS = [
    *[(DEFAULT_CALLER, "USA", flag, 0) for flag in (0, 1, 1)],
    *[
        (DEFAULT_CALLER, country, flag, 1)
        for country, flag in (("FR", None), ("FR", 2), (None, 1))
    ],
    *[(DEFAULT_CALLER.upper(), "SPAIN", 0, 1)] * 2,
    *[(None, "SPAIN", 0, export_no) for export_no in (0, 1)],
]

ACCESS_GRANTS = [
    *[
        (DEFAULT_CALLER, "MEMBER", "GROUP", group)
        for group in ("ANALYST_USA", "ANALYST_USA", "analyst_FR", "readers")
    ],
    *[
        ("readers", "MEMBER", "GROUP", group)
        for group in ("ANALYST_SPAIN", "outer", "readers")
    ],
    (None, "MEMBER", "GROUP", "readers"),
    (None, "OWN", "TABLE", "a"),
    ("readers", "SELECT", "TABLE", "a"),
    ("readers", "MODIFY", "TABLE", "hidden"),
    ("outer", "SELECT", "TABLE", "secret"),
    *[
        (DEFAULT_CALLER, "OWN", kind, key)
        for kind, key in (("TABLE", "a"), ("TABLE", "b"), ("SCHEMA", "hidden"))
    ],
    ("nobody", "OWN", "GROUP", "readers"),
]

ORANGE_SAMPLES = [
    (
        customer_id,
        variety,
        ph,
        acid,
        sugar,
        vitamin_c,
        enzymes,
        None,
        0.1,
        1.0 + i % 2,
        250.0,
        sulfur,
        quality,
    )
    for i, (
        customer_id,
        variety,
        ph,
        acid,
        sugar,
        vitamin_c,
        enzymes,
        sulfur,
        quality,
    ) in enumerate(
        [
            (0, "tavolo", 3.5, 1.0, 8.0, 60.0, 20.0, "12.5", "Good"),
            (1, "it's ${odd} \\", 3.7, 0.0, 8.0, 50.0, NAN, "12,5", "Bad"),
            (2, None, None, 1.0, 0.0, 40.0, 25.0, "n/a", None),
            (3, "", NAN, -1.0, 4.0, INF, 30.0, "NaN", "good"),
            (4, "Tavolo", -400.0, -1.0, -4.0, 50.0, 0.0, "-1e1", "Good"),
            (-5, "pérola {x}", INF, 1.0, INF, 500.0, -0.0, " 3", "Bad"),
            (-2, "unseen", 3.1, 2.0, 3.0, -7.0, 22.0, "", "Good"),
            (17, None, -INF, None, 3.0, None, None, None, "Bad"),
            (9, "tavolo", 3.3, 0.5, 9.0, 50.0, 21.0, "7.", "Bad"),
        ]
    )
]


def _make_tracking_event(
    kind,
    run_id,
    name=None,
    text=None,
    value=None,
    step=None,
    version=None,
    archive=None,
    experiment=1,
):
    return (
        kind,
        experiment,
        run_id,
        "parent" if text == "FINISHED" else None,
        name,
        text,
        value,
        step,
        version,
        archive,
    )


def _make_stage_transition(model_name, version, stage, archive=None):
    return _make_tracking_event(
        "stage", "registry", model_name, stage, version=version, archive=archive
    )


TRACKING_EVENTS = [
    (event_id, BASE_TIME + timedelta(seconds=event_id // 3), *event)
    for event_id, event in enumerate(
        [
            *[
                _make_tracking_event("status", "a", text=status)
                for status in ("RUNNING", "FINISHED")
            ],
            *[
                _make_tracking_event("status", run_id, text="FINISHED")
                for run_id in ("B", "c", "d", "unscored")
            ],
            _make_tracking_event("status", "d"),
            _make_tracking_event("status", "a", text="FINISHED", experiment=2),
            *[
                _make_tracking_event("param", "a", "max_depth", text)
                for text in ("4", None)
            ],
            _make_tracking_event("Param", "a", "learning_rate", "0.1"),
            *[
                _make_tracking_event(
                    "metric", "a", "val_roc_auc", value=value, step=step
                )
                for value, step in (
                    (0.1, 2),
                    (0.8, 2),
                    (0.2, 1),
                    (0.3, None),
                    (NAN, 3),
                    (None, 4),
                )
            ],
            *[
                _make_tracking_event("metric", run_id, "val_roc_auc", value=value)
                for run_id, value in (("B", 0.8), ("c", -INF), ("d", 0.9))
            ],
            _make_tracking_event(
                "metric", "a", "val_roc_auc", value=0.5, step=-1, experiment=2
            ),
            *[_make_stage_transition("m", version, "Production") for version in (1, 2)],
            _make_stage_transition("m", 3, "Staging"),
            _make_stage_transition("m", 4, "Production", True),
            _make_stage_transition("m", 1, "Production", False),
            *[_make_stage_transition("m", version, "None", True) for version in (5, 6)],
            _make_stage_transition("m", None, "Staging", True),
            _make_stage_transition("m", 4, None),
            _make_stage_transition(None, 1, "Staging", True),
            _make_stage_transition("n", 1, "production"),
            _make_stage_transition("n", 2, "Staging", True),
            _make_stage_transition("n", 2, "Staging", True),
        ]
    )
]

TABLES = {
    "sale_feed": SALE_FEED,
    "sale_facts": SALE_FACTS,
    "store_locations": STORE_LOCATIONS,
    "product_changes": PRODUCT_CHANGES,
    "weather_responses": WEATHER_RESPONSES,
    "landing_lines": LANDING_LINES,
    "flow_events": FLOW_EVENTS,
    "customer_profiles": CUSTOMER_PROFILES,
    "analyst_permissions": ANALYST_PERMISSIONS,
    "access_grants": ACCESS_GRANTS,
    "orange_samples": ORANGE_SAMPLES,
    "tracking_events": TRACKING_EVENTS,
    "orders": [(1, 10, "O"), (2, None, None), (3, 30, "F")],
    "lineitem": [
        *[(1, 5, 0, 2, 1.0, 2.5)] * 2,
        (1, None, 0, 2, 1.0, 1.0),
        (1, 9, 0, None, 1.0, None),
        (2, None, None, None, None, None),
        (99, 1, 0, 1, 1.0, 1.0),
    ],
}


def write_tables(
    output_dir: Path,
    schema_dir: str,
    keep: Callable[[dict], bool] = lambda record: True,
) -> str:
    """Write the rows matching ``keep`` as Parquet, using the schemas in ``schema_dir``. Short rows are null-padded."""
    for name, rows in TABLES.items():
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet").remove_metadata()
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(list(filter(keep, records)), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
