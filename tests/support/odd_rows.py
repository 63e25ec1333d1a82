"""Edge-case rows for every input table. All of them, including the malformed files, are synthetic test data."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

CURRENT_ACTIVITIES = """\ufeff<?xml version="1.0" encoding="ISO-8859-1"?>
<aid-activities version="2.03" xmlns:ext="https://ext.example/ns">
  <!-- <aid-activity><aid-identifier>COMMENTED</aid-identifier></aid-activity> -->
  <aid-activity default-currency="EUR" xml:lang="" hierarchy=" +2 " humanitarian="yes" ext:grade="A" ext:Grade="b"
                last-updated-datetime="2024-02-29T24:00:00" internal-id="7">
    <transaction>
      <value value-date="2023-02-29" currency="USD"> 00010.50 </value><value value-date="2024-02-29+02:00">1e3</value>
      <transaction-type code="3"/><remarks>late <b>again</b></remarks><remarks/>
    </transaction>
    <title>
      <narrative> R&amp;D <![CDATA[<wells>]]><!-- aside --> café&#13;\U0001f30d </narrative>
      <narrative xml:lang="fr"> </narrative><narrative>
      </narrative>
    </title>
    <sector code="00010" percentage=".5"/><sector/><sector code="" vocabulary="" percentage="1,000"/>
    <ext:review stage="a&#10;&quot;b"><title/><ext:note>kept</ext:note><aid-activity/></ext:review>
    <ext:review stage="2"/>
    <transaction/>stray text<title><narrative>Second</narrative></title>
    <aid-identifier>ODD-1</aid-identifier><aid-identifier>ODD-2</aid-identifier>
    <transaction><sector code="11110"/><aid-type code="A01"/></transaction>
    <transaction>
      <transaction-type code="4"/><value value-date="0000-01-01">5.</value><sector vocabulary="" code="12220"/>
      <recipient-country code=""/>
    </transaction>
    <recipient-country code="NA" percentage="64.1"/><recipient-country code="KE" percentage="35.8"/>
    <recipient-country code="KE" percentage="0.1"/><recipient-region code="298"/>
    <contact-info><email/><email>a@b.example</email></contact-info>
    <fss extraction-date="2100-02-29" priority="1"><forecast year="٢٠">NaN</forecast><forecast/></fss>
  </aid-activity>
  <aid-activity/>
  <aid-organisation/>
  <aid-activity><transaction><value currency="USD">9</value></transaction></aid-activity>
</aid-activities>
"""

LEGACY_ACTIVITIES = """<?xml version="1.0"?>
<aid-activities>
  <aid-activity default-currency="EUR" xml:lang="en" humanitarian="1">
    <aid-identifier>ODD-1</aid-identifier>
    <reporting-org type="10">One</reporting-org><reporting-org ref="XX-1" type="20" xml:lang="fr">Un</reporting-org>
    <title>Wells</title><title xml:lang="fr">Puits</title><title/><title><narrative>New style</narrative></title>
    <participating-org role="Funding">A</participating-org><participating-org role="funding"/>
    <participating-org role=""/>
    <other-identifier owner-name=""/><other-identifier owner-ref="R" owner-name="Owner">X-9</other-identifier>
    <activity-date type="start-planned" iso-date="2013-01-01"/>
    <contact-info><email/><email>second@b.example</email><mailing-address>Here</mailing-address></contact-info>
    <sector vocabulary="DAC-3" code="111"/><sector vocabulary="WB" code="X" percentage="40"/>
    <location>
      <administrative code="1" level="2"/><administrative vocabulary="G1"/><administrative code="3"/>
      <coordinates latitude="1.5" longitude="36.8"/><coordinates longitude="7"/><coordinates/>
    </location>
    <location><administrative level="1"/><point><pos>1 2</pos></point><coordinates latitude="9"/></location>
    <country-budget-items vocabulary="2"><budget-item code="1" percentage="50"/></country-budget-items>
    <transaction>
      <transaction-type code="D"/><value value-date="2013-05-01">800</value>
      <provider-org>First</provider-org><provider-org ref="P" xml:lang="de">Second</provider-org>
    </transaction>
    <transaction><transaction-type code="3"/><sector code="11110"/></transaction>
    <activity-website/><activity-website>https://wells.example</activity-website>
    <document-link url="https://a.example"><title>Plan</title></document-link><document-link/>
    <crs-add><aidtype-flag code="1" significance="1"/><aidtype-flag/></crs-add>
    <crs-add><aidtype-flag code="2"/></crs-add>
    <fss><forecast year="2014">12</forecast></fss>
  </aid-activity>
  <aid-activity><activity-website/><other-identifier/></aid-activity>
</aid-activities>
"""

LEGACY_ORGANISATIONS = """<aid-organisations version="1.05">
  <aid-organisation default-currency="USD">
    <aid-identifier>XX-1</aid-identifier><aid-identifier>XX-2</aid-identifier>
    <reporting-org>One</reporting-org><reporting-org ref="XX-1" xml:lang="fr">Un</reporting-org>
    <total-budget status="1"><value>5</value><budget-line/></total-budget>
    <document-link url=""><category/><category code="B01"/><language code="en"/><language code="fr"/></document-link>
  </aid-organisation>
</aid-organisations>"""


def activities(*identifiers: str, version: str = "2.03", body: str = "") -> str:
    """Build an XML document with one minimal activity per identifier."""
    elements = (
        f"<aid-activity><aid-identifier>{name}</aid-identifier>{body}</aid-activity>"
        for name in identifiers
    )
    return f'<aid-activities version="{version}">{"".join(elements)}</aid-activities>'


DUMP_FILES = [
    ("data/0odd/current file [1]%20é.v2.xml", "activity", CURRENT_ACTIVITIES),
    ("data/0odd/_legacy", "activity", LEGACY_ACTIVITIES),
    ("data/0odd-2/organisations.xml.gz", "organisation", LEGACY_ORGANISATIONS),
    ("data/0odd-2/no-records.xml", "activity", '<aid-activities version=""/>'),
    (
        "data/0odd-2/moved.xml",
        "activity",
        activities("MOVED", "REMOVED", version="10.0"),
    ),
    # Intentionally invalid files.
    ("data/0broken/missing.xml", "activity", None),
    ("data/0broken/empty.xml", "activity", ""),
    ("data/0broken/cut-off.xml", "activity", activities("A", "B")[:-25]),
    ("data/0broken/ampersand.xml", "activity", activities("A", "R & D")),
    ("data/0broken/two-roots.xml", "activity", activities("A") * 2),
    ("data/0broken/error-page.xml", "activity", "<html><body>Not found</body></html>"),
    ("data/0broken/other-kind.xml", "organisation", activities("A")),
    ("data/0broken/no-kind.xml", None, activities("A")),
]


def update(
    number: int,
    path: str,
    fetched_hours: int,
    received_hours: float,
    content: str | None,
    filetype: str = "activity",
) -> tuple:
    """Build a file update row: a put, or a delete if ``content`` is None. Times are hour offsets from 2024-07-01."""
    timestamps = (
        datetime(2024, 7, 1) + timedelta(hours=hours)
        for hours in (fetched_hours, received_hours)
    )
    return (
        number,
        path,
        filetype,
        "delete" if content is None else "put",
        *timestamps,
        content,
    )


FILE_UPDATES = [
    update(9001, "data/0odd-2/moved.xml", 30, 31, None),
    update(9002, "data/0odd-2/moved.xml", 2, 400, activities("RESURRECTED")),
    update(9003, "data/0odd/new.xml", 23, 24.001, activities("OVERTAKEN")),
    update(9004, "data/0odd/new.xml", 23, 23, activities("MOVED", "ADDED", "ODD-1")),
    update(9004, "data/0odd/new.xml", 23, 23, activities("MOVED", "ADDED", "ODD-1")),
    update(9005, "data/0odd/unknown.xml", 100, 100, None),
    update(9006, "data/0odd/_legacy", 200, 200, "<aid-activities>"),
    update(
        9007,
        "data/0broken/empty.xml",
        1,
        1,
        activities("MENDED", body="<transaction/>"),
    ),
    update(
        9008, "data/0broken/empty.xml", 300, 300, LEGACY_ORGANISATIONS, "organisation"
    ),
]

SIDE_FILES = [
    (
        "rates/odd.csv",
        'a,b,c,d,e,f,g\r\n2001-01-31,, eur ,"",x\\,NA,"A ""B"", C"\r\n#1,0,,,,,\r\n',
    )
]


def _make_record(number: int, filetype: str, fields: dict | None) -> tuple:
    return 900_000 + number, filetype, "0odd", "0odd-set", "0odd-set.xml", None, fields


def _make_amount(
    value: float | None, currency: str | None = "USD", **extra_fields
) -> dict:
    return {
        "value": {"$": value, "@currency": currency, "@value-date": ""},
        **extra_fields,
    }


def _make_payment(value: float, iso_date: str) -> dict:
    return _make_amount(value) | {
        "transaction-type": {"@code": "3"},
        "transaction-date": {"@iso-date": iso_date},
    }


def _make_period(start: str, end: str) -> dict:
    return _make_amount(1.0, None) | {
        "period-start": {"@iso-date": start},
        "period-end": {"@iso-date": end},
    }


def _make_related_activity(number: int, identifier: str, *parent_refs: str) -> tuple:
    links = [{"@ref": parent_ref, "@type": "1"} for parent_ref in parent_refs]
    fields = {
        "aid-identifier": identifier,
        "related-activity": links,
        "transaction": [_make_payment(number, "2020-01-01")],
    }
    return _make_record(number, "activity", fields)


_BOUNDARY_DATES = (
    "2019-12-31",
    "2020-01-01",
    "2020-02-29",
    "2020-12-31",
    "2021-01-01",
    "",
)
_NARRATIVES = [
    None,
    {},
    {"$": ""},
    {"@xml:lang": "fr"},
    {"$": ' "a"\\\n\U0001f30d', "@xml:lang": ""},
]
_INDICATOR_VALUES = {
    "target": [None, {"@value": "45%"}, {"@value": " +10.5 "}],
    "actual": [{"@value": "7\n"}, {"@value": "9"}],
}

RAW_RECORDS = [
    _make_record(1, "activity", None),
    _make_record(2, "activity", {}),
    _make_record(
        3,
        "activity",
        {
            "transaction": [None, {"sector": [None]}, {"value": {}}, _make_amount(5.0)],
            "sector": [],
        },
    ),
    _make_record(
        4,
        "activity",
        {
            "aid-identifier": "ODD-4",
            "@default-currency": "eur",
            "reporting-org": {"@ref": "ODD-ORG"},
            "title": {"narrative": _NARRATIVES},
            "description": [{"narrative": []}, {}],
            "activity-date": [
                {"@type": "1", "@iso-date": "2020-05-05"},
                {"@type": "1", "@iso-date": "2019-01-01"},
                None,
                {"@type": "1", "@iso-date": ""},
                {"@type": " 2", "@iso-date": "2020-01-01"},
            ],
            "contact-info": [
                {"email": ["a", None], "telephone": [], "website": ["x|y", ""]}
            ],
            "review-year": [],
            "document-link": [{"@url": "first", "url": "last"}, {"@url": "only"}],
            "conditions": {"condition": [None, {"@type": "1"}]},
            "sector": [None, {"@code": "111", "@percentage": -50.0}],
            "recipient-country": [
                {"@code": " ke", "@percentage": 50.0},
                {"@code": "", "@percentage": -50.0},
            ],
            "budget": [None, {}, _make_amount(100.0, None)],
            "transaction": [
                _make_payment(2.0**i, iso_date)
                for i, iso_date in enumerate(_BOUNDARY_DATES)
            ],
            "result": [
                {
                    "indicator": [
                        {"@ascending": False, "period": [None, _INDICATOR_VALUES, {}]},
                        {"period": [_INDICATOR_VALUES]},
                    ]
                }
            ],
        },
    ),
    _make_record(
        5,
        "organisation",
        {
            "organisation-identifier": "ODD-ORG",
            "@default-currency": "USD",
            "reporting-org": {"@ref": "ODD-ORG"},
            "review-year": [2020, None, 2020],
            "total-budget": [
                None,
                {"budget-line": [None, _make_amount(1.0)]},
                _make_period("2020-01-01", "2020-12-31"),
                _make_period("2020-02-29", "2020-02-29"),
                _make_period("2021-01-01", "2019-01-01"),
                _make_period("", "2030-01-01"),
                _make_period("0001-01-01", "9999-12-31"),
            ],
            "transaction": [_make_payment(1e6, "2020-06-01")],
        },
    ),
    _make_related_activity(6, "RING-A", "RING-B"),
    _make_related_activity(7, "RING-B", "RING-A", "RING-B"),
    _make_related_activity(8, "BELOW-RING", "RING-B", "NOWHERE"),
    *(
        _make_related_activity(
            10 + i, f"LINE-{i * 7 % 20}", f"LINE-{(i + 1) * 7 % 20}" * (i < 19)
        )
        for i in range(20)
    ),
]


def _make_raw_object(number: int, table: str, **values) -> tuple:
    base_fields = {
        "_link": f"{number}.{table}.0",
        "_link_activity": str(number),
        "dataset": "0odd-set",
        "prefix": "0odd",
    }
    return (
        900_000 + number,
        f"{table}.0",
        "[{}]",
        table,
        json.dumps(base_fields | values),
        "activity",
    )


RAW_OBJECTS = [
    _make_raw_object(
        1,
        "Odd:Kinds",
        when="2023-02-30",
        Kind=1,
        kind=True,
        list=[],
        none=None,
        mixed=1.5,
        almost="2024-01-30",
    ),
    _make_raw_object(
        2,
        "Odd:Kinds",
        when="2024-01-30 10:00:00.5-05:00",
        list=["a", ""],
        mixed=["b"],
        almost="2024-01-30\n",
    ),
    _make_raw_object(
        3,
        "Odd:Kinds",
        when="2024-01-30T10:00:00.Z",
        Kind=-1e20,
        **{"it's é.`x`": ' "a",\r\n\U0001f30d\\'},
    ),
    _make_raw_object(
        4, "organisation_odd_line", _link_odd="4.odd.0", _link_organisation="0", text=""
    ),
]

EXCHANGE_RATES = [
    ("2024-05-01", None, "AAA", *[None] * 4),
    ("2024-05-02", 2.0, "aaa", *[None] * 4),
    ("2024-05-01", 0.0, "BBB", *[None] * 4),
    ("2024-05-01", 3.0, "BBB", *[None] * 4),
    ("2020-02-30", 4.0, "BBB", *[None] * 4),
    ("2020-1-1", 5.0, "BBB", *[None] * 4),
    (None, 6.0, None, *[None] * 4),
]

_PUBLISHER_FIELDS = {"dataset": "0odd-set", "prefix": "0odd"}
_IDENTIFIERS = {
    "900001": "ODD-A",
    "9000010": " odd-a ",
    "900002": "ODD-B",
    "900003": " ",
    "900004": None,
}

ACTIVITIES = [
    {
        "_link_activity": link,
        "aididentifier": identifier,
        "defaultcurrency": "USD",
        **_PUBLISHER_FIELDS,
    }
    for link, identifier in _IDENTIFIERS.items()
]


def _make_transaction(
    activity: int,
    position: int,
    type_code: str | None,
    value: float | None,
    day_offset: int | None,
    **extra_fields,
) -> dict:
    return {
        "_link": f"90000{activity}.transaction.{position}",
        "_link_activity": f"90000{activity}",
        "aididentifier": {1: "ODD-A", 2: "ODD-B"}.get(activity),
        "reportingorg_ref": "ODD-ORG",
        "transactiontype_code": type_code,
        "value": value,
        "transactiondate_isodate": (
            None
            if day_offset is None
            else datetime(2024, 4, 1, position % 24) + timedelta(day_offset)
        ),
        **_PUBLISHER_FIELDS,
        **extra_fields,
    }


_LONG_NAME = " ".join(f"word{number}" for number in range(300))
_ORGANISATION_NAMES = [
    ("Acme  Ltd.", "R2"),
    ("acme ltd", "R1"),
    ("acme lte", "R0"),
    (" ACME LTD ", None),
    ("acme lt", None),
    ("xacme ltd", None),
    ("cme ltd", None),
    ("acem ltd", None),
    ("acmé ltd", None),
    (" . ", None),
    ("q", None),
    ("\U0001f30d", "R3"),
    (_LONG_NAME, "R4"),
    (_LONG_NAME.replace("word250", "wrd250"), None),
    ("^q", None),
]

AID_TRANSACTIONS = [
    _make_transaction(1, 2, "3", 100.0, 0, receiverorg_receiveractivityid="ODD-B"),
    _make_transaction(1, 26, "3", -0.0, 0, receiverorg_receiveractivityid="ODD-B"),
    _make_transaction(1, 3, "4", None, None, recipientcountry_code=""),
    _make_transaction(1, 4, "1", 60.0, 9, providerorg_provideractivityid="ODD-B"),
    *(
        _make_transaction(
            2, 50 + day, "1", 100.0, day, providerorg_provideractivityid="ODD-A"
        )
        for day in (-1, 0, 30, 31)
    ),
    _make_transaction(2, 0, "1", 0.0, 5, providerorg_provideractivityid="ODD-A"),
    _make_transaction(2, 1, "4", 500.0, 50, recipientregion_code="298"),
    *(
        _make_transaction(3, n, None, 8.0, 40, value_currency=c)
        for n, c in enumerate(["usd", "", " EUR", "AAA", "bbb"])
    ),
    _make_transaction(3, 9, None, 1.0, -900, value_currency="BBB"),
    *(
        _make_transaction(
            4,
            position,
            "",
            10.0**position,
            1,
            receiverorg_narrative=name,
            receiverorg_ref=ref,
        )
        for position, (name, ref) in enumerate(_ORGANISATION_NAMES)
    ),
    _make_transaction(9, 0, "3", 7.0, 1, value_currency="USD"),
]

TRANSACTION_SECTORS = [
    (
        f"900001.transaction.{parent}.sector.{position}",
        f"900001.transaction.{parent}",
        "900001",
        vocabulary,
        code,
        name,
    )
    for parent, position, vocabulary, code, name in (
        (2, 10, "1", "TENTH", None),
        (2, 9, "", "NINTH", "Ninth"),
        (2, 0, "2", "OTHER", None),
        (3, 0, None, None, "Name"),
    )
]

ACTIVITY_SECTORS = [
    (
        f"90000{activity}.sector.{position}",
        f"90000{activity}",
        "0odd",
        vocabulary,
        code,
        None,
        percentage,
    )
    for position, (activity, vocabulary, code, percentage) in enumerate(
        [
            (1, None, "111", 150.0),
            (1, "1", None, -50.0),
            (1, "", "112", 10.0),
            (1, "1", "113", 0.0),
            (2, "1", "111", None),
            (2, "1", "111", 50.0),
            (3, "1", "111", 0.3),
            (3, "1", "112", -0.1),
            (3, "1", "113", -0.2),
        ]
    )
]

RECIPIENT_PLACES = [
    (
        f"90000{activity}.place.{position}",
        f"90000{activity}",
        "0odd",
        kind,
        vocabulary,
        code,
        None,
        percentage,
    )
    for position, (activity, kind, vocabulary, code, percentage) in enumerate(
        [
            (1, "country", "9", "NA", 50.0),
            (1, "region", None, "298", None),
            (1, "region", "2", "X", 5.0),
            (1, "country", None, None, 10.0),
            (9, "country", None, "KE", 64.1),
            (9, "country", None, "KE", 0.1),
            (9, "country", None, "UG", 35.8),
            (9, "region", "1", "298", 50.0),
            (8, "region", "", "298", 100.0),
        ]
    )
]

EDGE_CASE_ROWS_BY_TABLE = {
    "extension_files": [],
    "dump_files": DUMP_FILES,
    "file_updates": FILE_UPDATES,
    "side_files": SIDE_FILES,
    "schema_nodes": [],
    "exchange_rates": EXCHANGE_RATES,
    "raw_records": RAW_RECORDS,
    "raw_objects": RAW_OBJECTS,
    "activities": ACTIVITIES,
    "aid_transactions": AID_TRANSACTIONS,
    "transaction_sectors": TRANSACTION_SECTORS,
    "activity_sectors": ACTIVITY_SECTORS,
    "recipient_places": RECIPIENT_PLACES,
}


def write_with_edge_case_rows(source: Path, target: Path) -> None:
    for name, rows in EDGE_CASE_ROWS_BY_TABLE.items():
        table = pq.read_table(source / f"{name}.parquet")
        row_dicts = [
            (
                row
                if isinstance(row, dict)
                else dict(zip(table.column_names, row, strict=True))
            )
            for row in rows
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(row_dicts, table.schema)]),
            target / f"{name}.parquet",
        )
