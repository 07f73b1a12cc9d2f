"""Small source tables with a much higher rate of data quality issues than real ones.

All names, numbers, notes and malformed lines are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from tests.support import make_arrow_table

EFFECTIVE = "CONTACTOS EFECTIVOS"
DISPOSITION_TREE = [
    ("V1", "VENTA-CERRADA", EFFECTIVE),
    ("V2", "venta-pendiente", "Contactos Efectívos"),
    ("V3", "Vénta-con tilde", EFFECTIVE),
    ("N1", "NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-PRECIO", EFFECTIVE),
    ("N1", "ANTIGUA", None),
    ("N2", "No Venta-Cliente pide no volver a llamár", EFFECTIVE),
    ("N3", "NO VENTA-DESCONFÍA-MINTIC", EFFECTIVE),
    ("N4", "NO  VENTA - 90 días--", EFFECTIVE),
    ("A1", "Agenda-volver a llamar", "CONTACTOS NO EFECTIVOS"),
    ("X1", "Sin Tipificacion", "NO CONTACTOS"),
    ("X2", None, "NO CONTACTOS"),
    ("", " - ", None),
    (None, "VENTA-SUELTA", EFFECTIVE),
]
CAMPAIGN_CODES = [
    ("XSELL", "HOME", "OUT1"),
    ("XSELL_B", "HOME", "OUT1"),
    ("PILOT", "TRIAL", "OUT9"),
]
STATUSES = [status for status, _, _ in DISPOSITION_TREE] + [
    "X1",
    "X2",
    "v1",
    "V1 ",
    "ZZ",
]
MALFORMED_PHONES = [
    None,
    "",
    "300123",
    "+573000000004",
    "300-000-0007",
    "30000000ñ",
    "SIN NUMERO",
]
MALFORMED_PHONES += ["300000000\n", "0000000000", "0000000000", "0000000000"]
EDGE_CASE_IDS = [None, "", "9999999999", "9999999999", "3000000001", "ñ41", "n41"]
NOTES = [
    None,
    "",
    " ",
    "a;b",
    'say "no"',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "#1",
    "📱",
]
PERIODS = ["202607"] * 12 + [
    "202604",
    "202605",
    "202606",
    "202606",
    "2026-07",
    "0",
    "",
    None,
]
BOUNDARY_TIMESTAMPS = [
    datetime(2026, 7, 1),
    datetime(2026, 6, 30, 23, 59, 59, 999999),
    datetime(2026, 7, 31, 23, 59, 59, 999999),
    datetime(2026, 8, 1),
    datetime(2026, 3, 29, 2, 30),
    datetime(1969, 12, 31, 23, 50, 0, 5),
]
# Sentinel values that source systems use for "never" and "forever".
SENTINEL_TIMESTAMPS = [datetime(1, 1, 1, 12), datetime(9999, 12, 31, 12)]
BAD_LINES = [
    None,
    "",
    "3000000001;;;202608;XSELL;;;;",
    "300;;;202608;XSELL;;;",
    "3000000001;;;202613;XSELL;;;",
    "3000000001;;;202608\n;XSELL;;;",
    "3000000001;;;２０２６08;XSELL;;;",
    "3000000001;;;202608;  ;;;",
    "3000000001;;;202608;XSELL;;1.234;",
    "3000000001;;;202608;XSELL;;123456789;",
    "3000000001;;;202608;XSELL;;\t12;",
    "3000000001;;;202608;XSELL;;;2026-02-30",
    "3000000001;;;202608;XSELL;;;2026-8-01",
    "3000000001;;;202608;XSELL;;;0000-01-01",
]
GOOD_LINES = [
    "0000000001;;;202608;XSELL;;0;1582-10-10",
    ' 3000000001 ; ;41;202608;XSELL;"Ana; 99999999.9 ;2024-02-29',
    "30000000ñ;x;;202609;xsell;;;",
    "30000000ñ;x;;202609;xsell;;;",
]


def write_messy_tables(folder, seed):
    for name, rows in generate_messy_rows(random.Random(seed)).items():
        pq.write_table(make_arrow_table(name, rows), f"{folder}/{name}.parquet")


def generate_messy_rows(rng):
    choice = rng.choice

    def random_phone(pool_size=150):
        return (
            choice(MALFORMED_PHONES)
            if rng.random() < 0.2
            else str(3000000000 + rng.randrange(pool_size))
        )

    def random_national_id():
        return (
            choice(EDGE_CASE_IDS)
            if rng.random() < 0.25
            else str(rng.randrange(20, 1200))
        )

    def random_flag():
        return choice([0, 0, 0, 1, 1, 1, None, 2])

    def random_date():
        return choice([None] + [date(2026, 6, 20) + timedelta(rng.randrange(48))] * 15)

    def random_timestamp():
        if rng.random() < 0.1:
            return choice([None, *BOUNDARY_TIMESTAMPS])
        start = datetime(2026, choice([6, 7, 7, 7]), choice([1, 3, 8, 8, 15, 29]), 22)
        return start + timedelta(
            minutes=15 * rng.randrange(14), microseconds=choice([0, 0, 0, 1])
        )

    def random_load_time():
        return datetime(2026, 6, 28, 6) + timedelta(days=rng.randrange(40))

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        return rows

    leads, calls, dials, sales = [], [], [], []
    for lead_id in range(300):
        phone = random_phone()
        leads.append(
            {
                "lead_id": lead_id,
                "phone": phone,
                "contact_phone": choice([phone, phone, random_phone(300)]),
                "national_id": random_national_id(),
                "period": choice(PERIODS),
                "campaign": choice(
                    ["XSELL"] * 6 + ["XSELL_B", "XSELL_B", "xsell", None]
                ),
                "customer_name": choice(
                    [None, "", " Ana Ñu ", "ANA NU", "Luz del Río Prueba"]
                ),
                "city": choice([None, "Alfa", "ALFA", "Beta"]),
                "segment": choice([None, "A", "B"]),
                "tenure_months": choice([None, -1, 0, 3, 12, 40, 2**31 - 1]),
                "monthly_fee": choice(
                    [None, Decimal(0), Decimal("19.90"), Decimal("99999999.99")]
                ),
                "data_mb": choice([None, 0, 500, 9000, 9000]),
                "assigned_on": random_date(),
                "notes": choice(NOTES),
            }
        )
    for call_id in rng.sample(range(-100, 5000), 1500):
        common_fields = {
            "call_id": call_id,
            "phone": choice(["0000000000", random_phone(), random_phone(200)]),
            "status": choice(STATUSES),
            "call_ts": random_timestamp(),
        }
        is_unreachable = (
            common_fields["phone"] in ("0000000000", "") and rng.random() < 0.8
        )
        call_row = common_fields | {
            "managed": random_flag(),
            "contacted": 0 if is_unreachable else random_flag(),
            "effective": random_flag(),
            "priority": choice([None, -(2**31), 1, 1, 1, 2, 2, 9, 9, 9]),
            "period": choice(PERIODS),
            "campaign": choice(["HOME"] * 8 + ["TRIAL", "", None]),
            "loaded_at": random_load_time(),
        }
        dialer_row = common_fields | {
            "duration_sec": choice([None, -1, 0, 5, 179, 180, 181, 900, 900, 2700]),
            "campaign": choice(["OUT1"] * 8 + ["out1", "", None]),
            "agent_id": choice([None, None, 1, 1, 1, 2, 3, 4]),
            "comments": choice(
                [None, "", "  ", "\n", "!!", "Muy CARO", "muy caro", "acepta"]
            ),
            "loaded_at": random_load_time(),
        }
        if rng.random() < 0.1:
            dialer_row |= choice(
                [
                    {"phone": random_phone()},
                    {"status": None},
                    {"call_ts": random_timestamp()},
                ]
            )
        if rng.random() < 0.005:
            dialer_row["duration_sec"] = 200_000
        calls += [call_row] if rng.random() < 0.95 else []
        dials += [dialer_row] if rng.random() < 0.95 else []
    for sale_id in range(120):
        for loaded_at in sorted(
            {random_load_time() for _ in range(choice([1, 1, 2, 3]))}
        ):
            sales.append(
                {
                    "sale_id": sale_id,
                    "phone": random_phone(400),
                    "national_id": random_national_id(),
                    "sale_date": random_date(),
                    "plan": choice(
                        [
                            None,
                            "5116",
                            "5116_F",
                            "5116_f",
                            "5143",
                            "5143_F",
                            "10",
                            "999",
                        ]
                    ),
                    "internet": random_flag(),
                    "voice": random_flag(),
                    "tv": random_flag(),
                    "customer_name": choice([None, "", "Ana Nu", "LUZ DEL RIO PRUE"]),
                    "agent_id": choice([None, 1, 2, 3, 9]),
                    "loaded_at": loaded_at,
                }
            )
    lines = ["﻿phone;and;so;on", *BAD_LINES, *GOOD_LINES]
    tables = {
        "leads": with_duplicates(leads),
        "calls": with_duplicates(calls),
        "dialer_log": with_duplicates(dials),
        "raw_sales": with_duplicates(sales),
        "dispositions": with_duplicates(
            [
                dict(zip(("status", "disposition", "contact_type"), row))
                for row in DISPOSITION_TREE
            ]
        ),
        "campaign_codes": [
            dict(zip(("lead_campaign", "call_campaign", "dialer_campaign"), row))
            for row in CAMPAIGN_CODES
        ],
        "lead_files": [
            {
                "line_id": 100 + line_no,
                "file_name": "a.txt",
                "line_no": line_no,
                "raw_line": line,
            }
            for line_no, line in enumerate(lines, start=1)
        ],
    }

    shifts = []
    for shift_id in range(60):
        start = choice(
            [
                random_timestamp(),
                random_timestamp(),
                datetime(2026, 8, choice([1, 4, 5])),
            ]
        )
        end = start and start + timedelta(
            minutes=choice([-15, 0, 15, 15, 30, 90, 200, 3000])
        )
        shifts.append(
            {
                "shift_id": shift_id,
                "agent_id": choice([None, 1, 1, 2, 3, 7]),
                "starts_at": start,
                "ends_at": choice([None] + [end] * 9),
                "lead_capacity": choice([None, -1, 0, 1, 1, 2]),
            }
        )
    tables["agent_shifts"] = with_duplicates(shifts)

    for record_id, sentinel_ts in enumerate(SENTINEL_TIMESTAMPS, start=9000):
        phone = {"phone": "3000000001"}
        claim = phone | {"call_id": record_id, "status": "V1", "call_ts": sentinel_ts}
        tables["leads"].append(
            leads[0] | {"lead_id": record_id, "assigned_on": sentinel_ts.date()}
        )
        tables["calls"].append(calls[0] | claim)
        tables["dialer_log"].append(
            dials[0] | claim | {"agent_id": 1, "duration_sec": 60}
        )
        order = phone | {"sale_id": record_id, "sale_date": sentinel_ts.date()}
        tables["raw_sales"].append(sales[0] | order)
    return tables
