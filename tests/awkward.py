"""Small edge-case tables with ties, duplicates, nulls, hot keys and boundary values.

All data, including the malformed messages and audits, is synthetic.
"""

import json
import random
import unicodedata
from datetime import timedelta

from tests.support import at, ticket
from ticketlake.model import POSITION, PRIORITIES, TICKET_TYPES

# Feed 9 has many rows but is missing from the feeds table.
# Rare feeds have one or two rows in some tables and none in others.
_SKEWED_FEED_IDS = [1, 1, 1, 1, 2, 2, 3, 9]
_RARE_FEED_IDS = range(100, 200)
_EDGE_CASE_TYPES = [
    None,
    "",
    " Connexion",
    "connexion\t",
    "FACTURATION",
    "Demande Inf",
    "ProblÃ¨me Technique",
    unicodedata.normalize("NFD", "Panne Matérielle"),
    "Résiliation",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "hier",
    "2025-02-30T10:00:00",
    "2025-03-30T24:00:00",
    "2025-03-30T10:00:60",
    "2025-03-30 10:00:00",
    "2025-03-30T10:00:00.1234567",
    "2025-03-30T10:00:00+02:00",
    "2025-03-30T10:00:00\n",
    "2025-03-30T02:30:00.5",
    "1969-12-31T23:59:59.999999",
]
_REQUESTS = [
    None,
    "",
    "   ",
    "\t",
    "Le câble est brûlé, BRÛLÉ !",
    unicodedata.normalize("NFD", "câble brûlé"),
    " mot de passe\r\n oublié ",
    'Un "remboursement" d\'urgence \\ 故障故障 🙂',
    "journal " * 3_000 + "remboursement",
]
_EDGE_CASE_KEYS = [None, b"", b"01000", b"\xff", b"\x01"]
_EDGE_CASE_VALUES = [
    None,
    b"",
    b"  ",
    b"null",
    b"42",
    b"{}",
    b"\x01\xfe\xff",
    b'[{"ticket_id": "a"}]',
    b'{"ticket_id": "a", "client_id": 1000,',
    b'{"ticket_id": "a", "client_id": "1000", "priority": 3}',
    b'{"ticket_id": "a", "client_id": 1000, "client_id": "x"}',
    b'{"ticket_id": "a", "client_id": 1.0, "version": 123456789012345678901234567890}',
    b'{"ticket_id": "b", "client_id": 3000000000, "request": {"code":1}, "tags": [], "ok": true}',
    b"{'ticket_id': 'c', 'client_id': 1001, 'request': 'il dit \"non\"'}",
    b'{"ticket_id": "d", "TYPE": "Connexion", "": "true"}{"ticket_id": "e"}',
    b'{"ticket_id": "f", "client_id": 1002, "request": "ab\xffm\xff"}',
]
_EDGE_CASE_AUDIT_BODIES = [
    None,
    "",
    "[]",
    "null",
    "{}",
    '{"last_update": "2025-03-30T02:00:00", "metrics": {"confirmed": 1',
    '{"last_update": "2025-03-30T02:00:00", "metrics": {"confirmed": 1}}\n}',
    "{'last_update': '2025-03-30T02:00:00', 'metrics': {'confirmed': 1}}",
    '{"last_update": 5, "metrics": {"confirmed": 7, "errors": 2, "start_time": 3}}',
    '{"last_update": "x", "metrics": 4}',
    '{"last_update": "x", "metrics": {"confirmed": "7", "sent_attempts": 9}}',
    '{"last_update": "x", "metrics": {"confirmed": 7.0, "start_time": "early"}}',
    '{"last_update": "aTb.cTd", "metrics": {"confirmed": 7, "errors": "2", "start_time": null}}',
    '{"last_update": "no time", "metrics": {"confirmed": 0, "sent_attempts": true}}',
    '{"metrics": {"confirmed": 7}}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    messages = generator.messages()
    files = generator.files()
    feed_configs = [(1, 60, 7), (2, None, None), (3, 86_400, 30), (4, 10, 1)]
    feed_configs += [(feed, 60, 10) for feed in _RARE_FEED_IDS[::2]]
    return {
        "feeds": [
            {
                "feed_id": feed,
                "topic": f"t{feed}",
                "trigger_seconds": interval,
                "retention_days": days,
            }
            for feed, interval, days in feed_configs
        ],
        "outbox_tickets": generator.with_repeats(
            [generator.entry(n) for n in range(120)]
        ),
        "publisher_runs": [generator.run(n) for n in range(60)],
        "deliveries": generator.with_repeats(
            [generator.delivery(n) for n in range(600)]
        ),
        "audit_saves": [generator.save(n) for n in range(300)],
        "topic_messages": messages,
        "lake_files": files,
        "lake_rows": generator.lake_rows(files, messages),
        "routing_rules": [generator.rule(n) for n in range(10)],
        "topic_appends": generator.with_repeats(generator.appends(messages)),
        "customer": [generator.customer(n) for n in range(990, 1020)],
        "nation": [{"n_nationkey": n, "n_name": f"Pays {n}"} for n in range(3)],
    }


class _RowGenerator(random.Random):
    def mostly(self, default, *alternatives, chance=0.2):
        return self.choice(alternatives) if self.random() < chance else default

    def feed(self, frequent_ids=_SKEWED_FEED_IDS):
        return self.mostly(self.choice(frequent_ids), *_RARE_FEED_IDS)

    def time(self):
        day = self.choice([-8, -7, -1, 0, 0, 0, 0, 1, 2, 7])
        minutes = 10 * self.choice([*range(6, 22), 78, 84, 90])
        return at(
            days=day, minutes=minutes, microseconds=self.mostly(0, 1, -1, 500_000)
        )

    def with_repeats(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        return self.sample(rows, len(rows))

    def ticket(self):
        base_ticket = ticket(self.mostly(self.randrange(400), 1, chance=0.3))
        return {
            "ticket_id": self.mostly(
                base_ticket["ticket_id"], None, "", "a", "É", chance=0.1
            ),
            "client_id": self.mostly(
                self.randrange(1000, 1040), 1000, 1000, None, -1, chance=0.5
            ),
            "creation_date": self.mostly(self.time().isoformat(), *_EDGE_CASE_DATES),
            "request": self.mostly(
                f"La pompe {self.choice('abc') * 3} fuit.", *_REQUESTS
            ),
            "type": self.mostly(self.choice(TICKET_TYPES), *_EDGE_CASE_TYPES),
            "priority": self.mostly(
                self.choice([*PRIORITIES, "CRITIQUE"]), None, "hâute ", "P1"
            ),
        }

    def offset(self):
        return self.randrange(90) + self.mostly(0, 3_000_000_000, chance=0.1)

    def entry(self, entry_id):
        created_at = self.mostly(self.time(), None)
        metadata = {
            "entry_id": entry_id,
            "feed_id": self.feed(),
            "queued_at": self.time(),
        }
        return metadata | self.ticket() | {"created_at": created_at}

    def run(self, run_id):
        started_at = self.time()
        duration = timedelta(minutes=10 * self.randrange(-1, 4))
        return {
            "run_id": run_id,
            "feed_id": self.feed(),
            "started_at": started_at,
            "ended_at": self.mostly(started_at + duration, None, chance=0.05),
            "end_reason": self.choice(
                ["stopped", "stopped", "crashed", "no_broker", None]
            ),
        }

    def delivery(self, delivery_id):
        sent_at = self.time()
        return {
            "delivery_id": delivery_id,
            "feed_id": self.feed(),
            "run_id": self.randrange(10, 70),
            "ticket_id": self.ticket()["ticket_id"],
            "sent_at": sent_at,
            "outcome": self.mostly(
                "confirmed", *["error"] * 4, "pending", "Error", chance=0.5
            ),
            "answered_at": self.mostly(
                sent_at - timedelta(hours=1), self.time(), None, chance=0.4
            ),
            "error_kind": self.choice([None, "timeout", "Reset"]),
            "partition_no": self.mostly(self.randrange(2), 7, None),
            "msg_offset": self.mostly(self.offset(), None, chance=0.1),
        }

    def save(self, save_id):
        saved_at = self.time()
        confirmed = self.randrange(60)
        metrics = {"sent_attempts": confirmed + 2, "confirmed": confirmed, "errors": 1}
        audit = {
            "last_update": saved_at.isoformat(),
            "metrics": metrics | {"start_time": "then"},
        }
        body = self.mostly(
            json.dumps(audit, indent=4), *_EDGE_CASE_AUDIT_BODIES, chance=0.45
        )
        feed = self.feed()
        return {"save_id": save_id, "feed_id": feed, "saved_at": saved_at, "body": body}

    def messages(self):
        positions = {
            (self.feed(), self.randrange(2), self.offset() + 5) for _ in range(850)
        }
        duplicate_ticket = self.ticket() | {"ticket_id": "a"}
        rows = []
        for feed, partition, offset in sorted(positions):
            payload = self.mostly(self.ticket(), duplicate_ticket)
            serialized = json.dumps(payload, ensure_ascii=self.random() < 0.5).encode()
            value = self.mostly(serialized, *_EDGE_CASE_VALUES)
            key = self.mostly(str(payload["client_id"]).encode(), *_EDGE_CASE_KEYS)
            position = {
                "feed_id": feed,
                "partition_no": partition,
                "msg_offset": offset,
            }
            content = {"msg_time": self.time(), "msg_key": key, "msg_value": value}
            rows.append(
                position | content | {"ticket": payload if value is serialized else {}}
            )
        return self.sample(rows, len(rows))

    def appends(self, messages):
        """Generate broker append records for ``messages`` and for messages no longer retained."""
        positions = {tuple(message[name] for name in POSITION) for message in messages}
        positions |= {
            (self.feed(), self.randrange(3), self.randrange(5)) for _ in range(60)
        }
        return [
            dict(zip(POSITION, position), appended_at=self.time())
            for position in sorted(positions)
        ]

    def customer(self, customer_id):
        details = {
            "c_name": f"Client {customer_id}",
            "c_nationkey": customer_id % 4,
            "c_mktsegment": "BTP",
        }
        return {"c_custkey": customer_id} | self.mostly(details, {})

    def files(self):
        rows = []
        for file_id in range(150):
            from_offset = self.offset()
            length = self.mostly(
                self.randrange(1, 5), 0, -3, 40, 3_000_000_000, chance=0.1
            )
            rows.append(
                {
                    "file_id": file_id,
                    "feed_id": self.feed(_SKEWED_FEED_IDS[:-2]),
                    "batch_no": self.mostly(self.randrange(60), None),
                    "partition_no": self.mostly(self.randrange(2), None, 7, chance=0.1),
                    "from_offset": self.mostly(from_offset, None, chance=0.05),
                    "until_offset": self.mostly(
                        from_offset + length, None, chance=0.05
                    ),
                    "written_at": self.time(),
                    "size_bytes": self.randrange(3_000),
                    "is_committed": self.mostly(True, False),
                    "is_readable": self.mostly(True, False, chance=0.015),
                }
            )
        return rows

    def lake_rows(self, files, messages):
        records = [
            (self.feed(), self.randrange(100, 200), self.ticket()) for _ in range(300)
        ]
        for file in files:
            offset_range = range(file["from_offset"] or 0, file["until_offset"] or 0)
            records += [
                (file["feed_id"], file["file_id"], message["ticket"])
                for message in messages
                if all(message[key] == file[key] for key in ("feed_id", "partition_no"))
                and message["msg_offset"] in offset_range
                and self.random() < 0.9
            ]
        return [
            {
                "row_id": row_id,
                "feed_id": feed,
                "file_id": file,
                "last_processed_at": self.time(),
            }
            | fields
            for row_id, (feed, file, fields) in enumerate(
                self.sample(records, len(records))
            )
        ]

    def rule(self, rule_id):
        return {
            "rule_id": rule_id,
            "rule_rank": self.randrange(3),
            "match_type": self.mostly(self.choice(TICKET_TYPES), None, chance=0.5),
            "match_priority": self.mostly(self.choice(PRIORITIES), None, chance=0.5),
            "match_text": self.choice(
                [None, None, "", "brûlé", "remboursement", "%", "."]
            ),
            "target_team": f"Équipe {rule_id % 4}",
            "valid_from": self.time(),
            "valid_to": self.choice([None, self.time()]),
        }
