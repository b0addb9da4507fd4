"""Generate small edge-case extracts that often violate anything the sources don't guarantee.

All people, ids and malformed file lines are synthetic. Every foreign key is skewed: in each table,
one value accounts for about a third of the rows.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from rulebatch.functions.dates import shift_months
from tests.support import codes

NAMES = [
    *(
        "Ana",
        "ANA",
        " Ana ",
        "Anna",
        "Li",
        "O",
        "",
        " ",
        "Rojas",
        "Rosas",
        "De  la Vega",
    ),
    *("Núñez", "Núñez", "Álvarez", "Zapata", "\U00020b9fa", "ｚo", "Larga" * 45),
    *('Said "hi", twice', "two\nlines", "cr\r\nlf", "back\\slash", None),
]
IDS = [7, 41, 123, 1000, 99_999, 7_654_321, 12_345_678, 123_456_789, 9_876_543_210_123]
EDGE_DAYS = [
    *(date(2023, 12, 31), date(2024, 1, 1), date(2024, 2, 29), date(2024, 12, 30)),
    *(date(2024, 12, 31), date(2025, 1, 1), date(2025, 2, 28), date(2025, 3, 1)),
    *(date(2025, 3, 14), date(2025, 3, 15), date(2025, 3, 16), date(2027, 3, 15)),
]
FIELD_TEXTS = [
    *(
        "",
        " ",
        "\t7\r",
        "007",
        "-0",
        "+1",
        "1.000",
        "1e3",
        "x",
        "1\n",
        "١",
        "9" * 10,
        "9" * 19,
    ),
    *(
        "31/02/2024",
        "29/02/2024",
        "29/02/2023",
        "1/2/2024",
        "2024-02-01",
        "31/12/1899",
        "loan_id",
    ),
    *("01/01/1900", "00/01/2024", "01/13/2024", "01/01/2024\n"),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = _RandomData(seed)
    code_lists = [
        *codes("client_type", {1: "Paid", 2: "Trabajadores independientes", 3: None}),
        *codes("client_type", {4: "trabajadores independientes "}),
        *codes(
            "marital_status",
            {10: "Married", 20: "Éloigné", 30: "", 40: None, 50: "separated"},
        ),
        *codes("marital_status", {60: "\U00020b9f", 70: "Other"}),
        *codes(
            "specialty",
            {100: "Bones", 200: None, 700: "Skin", 800: "Skin", 1800: "Scans"},
        ),
        *codes(
            "unit",
            {100: "Day", 200: "Ward", 700: "Ward", 600: None, 900: "É", 1100: "Desk"},
        ),
    ]
    return {
        "code_lists": code_lists,
        **_generate_bank_tables(rng),
        **_generate_staff_tables(rng),
        **_generate_clinic_tables(rng),
    }


class _RandomData(random.Random):
    def maybe(self, value, null_probability=0.07):
        return None if self.random() < null_probability else value

    def pointer(self, keys):
        """Return a foreign key: ``keys[0]`` about a third of the time, sometimes null or orphaned."""
        return (
            keys[0] if self.random() < 0.35 else self.maybe(self.choice([*keys, 999]))
        )

    def day(self):
        random_date = date(2022, 10, 1) + timedelta(self.randrange(930))
        return self.choice(EDGE_DAYS) if self.random() < 0.2 else random_date

    def birthday(self):
        age = self.choice([-2, -1, 0, 9, 10, 11, 65, 71, 76, 81, 86, 121])
        return self.maybe(
            date(2025 - age, self.choice([2, 3]), self.choice([14, 15, 16]))
        )

    def moment(self, base_date=None):
        day = (base_date or self.day()) + timedelta(
            self.choice([-61, -60, 0, 0, 0, 1, 60, 61])
        )
        return datetime.combine(
            day, self.choice([time(0), time(0, 0, 0, 1), time(0, 30)])
        )

    def money(self):
        return self.maybe(
            Decimal(self.choice(["0", "0.1", "-70.25", "105555", "987654321.125"]))
        )

    def person(self):
        columns = ("first_name", "middle_name", "paternal_surname", "maternal_surname")
        names = {
            column: self.choice(NAMES[: self.choice([4, len(NAMES)])])
            for column in columns
        }
        return {"check_digit": self.maybe(self.choice("05Kk")), **names}

    def redelivered(self, records):
        return [*records, *self.sample(records, len(records) // 8), *[records[0]] * 30]


def _generate_bank_tables(rng: _RandomData) -> dict[str, list[dict]]:
    client_ids = list(range(1, 61))
    loan_ids = list(range(100, 260))
    amounts = [
        -250_000,
        0,
        99_999,
        100_000,
        999_999,
        1_000_000,
        3_000_000,
        3_000_001,
        9 * 10**11,
    ]
    clients = [
        dict(
            client_id=client_id,
            national_id=rng.pointer([*IDS, *range(5_000_000, 5_000_030)]),
            type_code=rng.pointer([2, 1, 3, 4, 10]),
            **rng.person(),
        )
        for client_id in client_ids
    ]
    loans = [
        dict(
            loan_id=loan_id,
            client_id=rng.pointer(client_ids),
            requested_on=(day := rng.maybe(rng.day())),
            requested_amount=rng.maybe(rng.choice(amounts), 0.15),
            product_code=rng.maybe(rng.choice([1, 1, 2, 3, 4])),
            recorded_at=rng.moment(day),
        )
        for loan_id in loan_ids
    ]
    loans[0].update(client_id=client_ids[0], product_code=2)
    installments = []
    for loan_id in [*loan_ids[:140], 998]:
        numbers = range(rng.choice([-2, 1, 1, 1]), rng.randint(2, 9))
        if loan_id == loan_ids[0]:
            numbers = [
                *range(-3, 150),
                *range(65_480, 65_600),
                *range(131_060, 131_090),
            ]
        start = date(
            rng.choice([2022, 2023, 2024]), rng.choice([1, 7, 12]), rng.randint(27, 31)
        )
        for index, number in enumerate(n for n in numbers if rng.random() < 0.95):
            due_on = (
                shift_months(start, index % 30) if rng.random() < 0.9 else rng.day()
            )
            paid_on = due_on + timedelta(rng.choice([-3, 0, 1, 1, 40, 90, 91]))
            installments.append(
                dict(
                    loan_id=loan_id,
                    installment_no=number,
                    due_on=rng.maybe(due_on, 0.04),
                    amount=rng.money(),
                    paid_on=rng.maybe(paid_on, 0.35),
                    paid_amount=rng.money(),
                )
            )
    postings = [
        dict(
            posting_id=posting_id,
            loan_id=(loan_id := rng.pointer(loan_ids[:40])),
            installment_no=1 if loan_id == loan_ids[0] else rng.pointer([1, 2, 3, 4]),
            paid_on=rng.choice([None, *EDGE_DAYS[:2]]),
            paid_amount=rng.choice([None, Decimal(105555)]),
            posted_at=rng.moment(EDGE_DAYS[2]),
        )
        for posting_id in range(400)
    ]
    requests = [
        dict(
            request_id=request_id,
            loan_id=rng.pointer(loan_ids),
            n=rng.maybe(rng.choice([-1, 0, 1, 1, 2, 2, 3, 26])),
            requested_at=rng.moment(EDGE_DAYS[6]),
        )
        for request_id in range(240)
    ]
    lines = []
    for line_id in range(400):
        loan = rng.choice([loans[0], *rng.sample(loans, 2)])
        day = loan["requested_on"] and f"{loan['requested_on']:%d/%m/%Y}"
        values = [loan["loan_id"], loan["client_id"], day, loan["requested_amount"]]
        fields = [
            "" if v is None else str(v) for v in [*values, loan["product_code"], ""]
        ]
        corrupted = [
            rng.choice(FIELD_TEXTS) if rng.random() < 0.2 else text for text in fields
        ]
        text = rng.maybe(";".join(corrupted[: rng.choice([0, 1, 4, 6, *[5] * 16])]))
        lines.append(
            dict(
                line_id=line_id, file_name=rng.choice(["a", "A", "a "]), line_text=text
            )
        )
    return {
        "bank_clients": clients,
        "loans": rng.redelivered(loans),
        "installments": installments,
        "installment_postings": rng.redelivered(postings),
        "deferral_requests": rng.redelivered(requests),
        "loan_file_lines": lines,
    }


def _generate_staff_tables(rng: _RandomData) -> dict[str, list[dict]]:
    employees = [
        dict(
            employee_id=employee_id,
            national_id=rng.pointer(IDS),
            hired_on=rng.birthday(),
            born_on=rng.birthday(),
            salary=rng.maybe(rng.choice([-(2**63), -1234, 0, 1, 7, 350_000, 350_001])),
            status_code=rng.pointer([10, 20, 30, 40, 50, 60, 70, 100]),
            **rng.person(),
        )
        for employee_id in range(-10, 2000, 10)
    ]
    for employee in employees[::3]:
        first_name = rng.choice(["Éva", "éVA"])
        employee.update(first_name=first_name, status_code=10, salary=0, hired_on=None)
    return {"employees": employees}


def _generate_clinic_tables(rng: _RandomData) -> dict[str, list[dict]]:
    patient_ids = [*IDS, *range(2000, 2250)]
    doctor_ids = [*IDS, *range(3000, 53_000, 1000)]
    patients = [
        dict(
            national_id=national_id,
            born_on=date(1900, 1, 1) if rng.random() < 0.35 else rng.birthday(),
            **rng.person(),
        )
        for national_id in patient_ids
    ]
    units = [200, 100, 600, 700, 900, 1100, 800]
    doctors = [
        dict(national_id=national_id, unit_code=rng.pointer(units), **rng.person())
        for national_id in doctor_ids
    ]
    visits = [
        dict(
            visit_id=visit_id,
            patient_id=rng.pointer(patient_ids[:70]),
            doctor_id=rng.pointer(doctor_ids[:50]),
            specialty_code=rng.pointer([700, 100, 200, 800, 900]),
            visited_on=(day := rng.maybe(rng.day())),
            recorded_at=rng.moment(day),
        )
        for visit_id in range(1000)
    ]
    payments = [
        dict(
            visit_id=(
                visit["visit_id"] if rng.random() < 0.95 else -1 - visit["visit_id"]
            ),
            due_on=rng.maybe(due_on := rng.day()),
            paid_on=rng.maybe(
                due_on + timedelta(rng.choice([-1, 0, 1, 1, 2, 30, 400])), 0.2
            ),
            recorded_at=rng.moment(visit["recorded_at"].date()),
        )
        for visit in visits[:920]
    ]
    return {
        "patients": patients,
        "doctors": doctors,
        "visits": rng.redelivered(visits),
        "payments": rng.redelivered(payments),
    }
