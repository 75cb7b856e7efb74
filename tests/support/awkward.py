"""Generate random datasets with frequent ties, boundary values, nulls, duplicates and skewed keys.

All data is synthetic, and much of the text is intentionally malformed.
"""

from datetime import date, datetime, timedelta
from random import Random

from duebook import STANDARD

STATUSES = (
    6 * ["PENDIENTE"]
    + 5 * ["COBRADA TOTAL"]
    + ["COBRADA PARCIAL", "cobráda parcial", "pendiénte"]
)
EDGE_CASE_STATUSES = [
    "Péndiente",
    "PENDIENTE ",
    " COBRADA  TOTAL",
    "PENDIENTE\n",
    "ANULADA",
    "ánulada",
    "",
    None,
]

INVALID_DATES = [
    None,
    "",
    " ",
    "sin fecha",
    "2025",
    "2025-03",
    "2025-02-30",
    "0000-00-00",
    "0000-05-05",
    "07/03/2025",
]
EDGE_CASE_DATES = [
    "0001-01-01",
    "1582-10-10",
    "2052-01-07",
    "2024-02-29",
    "+2025-03-07",
    "\t2025-03-07",
    "20250-3-7",
]
EDGE_CASE_END_DATES = [
    None,
    None,
    date.min,
    date.max,
    date(2025, 2, 28),
    date(2025, 5, 31),
    STANDARD.run_date,
]

AMOUNTS = [None, "0.00", "-50.25", "0.01", "9999999999999999.99", "1000.00", "1000.00"]
PERIODS = [None, "", "3-2025", "13-2025", "03-2025\n", "03/2025", "01-0001", "12-2030"]

NOTES = [
    "",
    "  ",
    "NULL",
    "null",
    '""',
    ' dijo "mañana", nada más ',
    "carpeta\\cobros\\",
    "una línea\notra\r\nla última\r",
    "#1; ⚠ 📎\t",
    "\\N",
    "falta la planilla",
    "FALTA LA PLANILLA ",
    "en auditoría. " * 400,
]

TAGS = [
    "urgente",
    "URGENTE ",
    "auditoría",
    "auditoria",
    "Ñu",
    "débito",
    "portal",
    "📎",
    "ｚ",
    "",
    " ",
    None,
]
SERVICE_TYPES = 4 * ["APOYO"] + [
    "apóyo ",
    "ESCOLAR",
    "TERAPIAS",
    "Terápias",
    "TERAPIAS ",
    "",
    None,
]
FIRST_NAMES = [
    "Ana",
    "ANÁ ",
    "Aná",
    "Anna",
    "Hanna",
    "Hanne",
    "Naa",
    "A",
    "Ø",
    "Leo",
    "Lea",
    "",
    None,
]
SURNAMES = ["Paz", "Paz", "PÁZ ", "Pas", "Núñez", "NUNEZ", " ", None]

# Day counts on either side of the business rule thresholds.
BOUNDARY_DAYS = [
    -1,
    0,
    1,
    28,
    29,
    44,
    45,
    46,
    47,
    52,
    53,
    59,
    60,
    61,
    67,
    68,
    89,
    90,
    91,
    180,
    181,
    210,
    211,
    365,
    366,
]

INVOICES, SERVICES = 900, 90


class _RandomDataGenerator(Random):
    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.15
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def key(self, max_id: int) -> int:
        """Return a skewed foreign key: 1 about a third of the time, and occasionally an unmatched ID."""
        return 1 if self.random() < 1 / 3 else self.randint(1, max_id + 1)

    def days(self, max_days: int) -> timedelta:
        return timedelta(self.mostly(self.randint(0, max_days), BOUNDARY_DAYS, 0.4))

    def past_day(self, max_days: int = 500) -> date:
        return self.choice(
            [STANDARD.run_date, STANDARD.run_date, date(2025, 12, 31)]
        ) - self.days(max_days)

    def near(self, timestamp: datetime) -> datetime:
        return timestamp + timedelta(microseconds=self.choice([0, 0, -1, 1]))

    def moment_on(self, day: date) -> datetime:
        minutes = self.choice([0, 120, 150, 180, 660, 660, 690, 721, 1410])
        return self.near(
            datetime(day.year, day.month, day.day) + timedelta(minutes=minutes)
        )

    def typed_in(self, day: date) -> str | None:
        variants = [
            f"{day.year}-{day.month}-{day.day}",
            f" {day}",
            f"{day}\n",
            f"{day} 10:30:00",
            f"{day}T",
            f"{day}5",
        ]
        return self.mostly(
            self.mostly(str(day), variants), INVALID_DATES + EDGE_CASE_DATES, 0.1
        )

    def number(self) -> str | None:
        serial = self.mostly(
            self.randint(1, 150), [9_999, 10_000, 10_002, 35_000, 99_999_999]
        )
        return self.mostly(
            f"{self.randint(1, 2):05d}-{serial:08d}",
            [None, "S/N", f"1-{serial}", "00001-00000007\n"],
        )

    def invoice(
        self,
        invoice_id: int,
        issued: date,
        paid: date | None = None,
        typed: bool = False,
    ) -> dict:
        sent = issued + timedelta(self.choice([-1, 0, 3, 7, 8]))
        paid = paid or sent + self.days(90)
        if typed:
            dates = (self.moment_on(issued), sent, self.moment_on(paid))
        else:
            dates = map(self.typed_in, (issued, sent, paid))
        return {
            **{
                name: self.mostly(value, [None], 0.05)
                for name, value in zip(("issued", "sent", "paid"), dates)
            },
            "id": invoice_id,
            "invoice_no": self.number(),
            "amount": self.mostly(f"{self.gauss(1000, 40):.2f}", AMOUNTS, 0.4),
            "status": self.mostly(self.choice(STATUSES), EDGE_CASE_STATUSES),
            "period": self.mostly(f"{issued:%m-%Y}", PERIODS),
            "os_id": self.mostly(self.key(5), [None], 0.05),
            "service_id": self.mostly(self.key(SERVICES), [None], 0.05),
            "notes": self.choice(
                [None, self.choice(NOTES), f"Reemplaza a {self.number()}9"]
            ),
        }

    def change(self, change_id: int) -> dict:
        day = STANDARD.run_date + timedelta(
            self.choice([-3, 0, 1, 6, 7, 14, 30, 60, 61, 62, 66, 67, 90, 91, 92])
        )
        committed_ts = self.moment_on(day)
        delay = timedelta(hours=self.mostly(0, [1, 72, 72, 400], 0.4))
        invoice_id = self.mostly(
            self.key(120), [INVOICES + 500 + offset for offset in range(30)]
        )
        row = self.invoice(
            invoice_id,
            day - timedelta(self.choice([0, 38, 39, 40, 45, 45, 46, 400])),
            paid=day,
        )
        operation = self.choice("IUUUUUDX")
        return {
            **(self.mostly({"id": invoice_id}, [row]) if operation == "D" else row),
            "change_id": change_id,
            "committed_ts": committed_ts,
            "received_ts": self.near(committed_ts + delay),
            "operation": operation,
        }

    def service(self, service_id: int) -> dict:
        return {
            "service_id": service_id,
            "client_id": self.mostly(self.randint(1, 70), [None, 522]),
            "first_name": self.choice(FIRST_NAMES),
            "surname": self.choice(SURNAMES),
            "service_type": self.choice(SERVICE_TYPES),
            "assignee_id": self.mostly(None, [7], 0.3),
            "state": self.mostly(1, [0, 2, None], 0.25),
            "activated": self.mostly(self.past_day(), [None, date(2026, 3, 3)]),
        }

    def assignment(self) -> dict:
        start = self.mostly(
            self.past_day(),
            [date(2025, 3, 1), date(2025, 5, 31), date(2026, 3, 3)],
            0.3,
        )
        end = self.mostly(start + self.days(40), EDGE_CASE_END_DATES, 0.3)
        service_id = self.mostly(self.key(SERVICES), [None], 0.05)
        return {
            "service_id": service_id,
            "start_date": self.mostly(start, [None], 0.05),
            "end_date": end,
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        """Return the rows shuffled, with a sample duplicated and the last row repeated many times."""
        with_duplicates = (
            rows + self.sample(rows, len(rows) // 10) + rows[-1:] * (len(rows) // 3)
        )
        return self.sample(with_duplicates, len(with_duplicates))


def make_edge_case_dataset(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    overlapping_and_new_ids = range(INVOICES - 20, INVOICES + 150)
    tags = [
        {"id": rng.mostly(rng.key(300), [None, INVOICES + 9]), "tag": rng.choice(TAGS)}
        for _ in range(1200)
    ]
    return {
        "invoices": [
            rng.invoice(invoice_id, rng.past_day())
            for invoice_id in range(1, INVOICES + 1)
        ],
        "typed_invoices": [
            rng.invoice(invoice_id, rng.past_day(), typed=True)
            for invoice_id in overlapping_and_new_ids
        ],
        "changes": rng.with_copies([rng.change(change_id) for change_id in range(900)]),
        "tags": rng.with_copies(tags),
        "payers": [
            {"os_id": os_id, "payer": name}
            for os_id, name in {
                1: "Norte",
                2: "Norte",
                3: None,
                4: 'Sur, "la vieja"',
                5: "",
                99: "Sin uso",
            }.items()
        ],
        "services": rng.with_copies(
            [rng.service(service_id) for service_id in range(1, SERVICES + 1)]
        ),
        "assignments": rng.with_copies([rng.assignment() for _ in range(300)]),
    }
