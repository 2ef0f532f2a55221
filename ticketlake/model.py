"""The ticket data model: fields, allowed values and related record schemas."""

# Ticket fields and their types, in message order.
TICKET_FIELDS = {
    "ticket_id": "string",
    "client_id": "int",
    "creation_date": "string",
    "request": "string",
    "type": "string",
    "priority": "string",
}

# The ticket types that publishers are expected to send.
TICKET_TYPES = (
    "Problème Technique",
    "Facturation",
    "Demande Info",
    "Connexion",
    "Panne Matérielle",
)

# Priorities, from lowest to highest.
PRIORITIES = ("BASSE", "MOYENNE", "HAUTE", "CRITIQUE")
URGENT_PRIORITIES = ("HAUTE", "CRITIQUE")
CRITICAL = "CRITIQUE"

# Inclusive range of valid client ids.
CLIENT_ID_RANGE = (1000, 9999)

# Built-in routing from ticket type to team, with a default for all other values.
TEAM_BY_TYPE = {
    "Panne Matérielle": "Support Technique",
    "Problème Technique": "Support Technique",
    "Connexion": "Support Réseau",
    "Facturation": "Support Compta",
}
DEFAULT_TEAM = "Support Clientèle"

# Teams keyed by an ASCII slug, for use in column and directory names.
TEAMS = {
    "technique": "Support Technique",
    "reseau": "Support Réseau",
    "compta": "Support Compta",
    "clientele": "Support Clientèle",
}

# Feed id assigned to audits, lakes and messages in a single-feed deployment.
SINGLE_FEED_ID = 1

# Number of confirmations between audit snapshots.
AUDIT_EVERY = 10

# Audit counter names.
COUNTERS = ("sent_attempts", "confirmed", "errors")

# The columns that identify a topic partition, and a message within it.
PARTITION = ("feed_id", "partition_no")
POSITION = (*PARTITION, "msg_offset")

TICKET_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in TICKET_FIELDS.items())
POSITION_SCHEMA = "feed_id bigint, partition_no int, msg_offset bigint"
MESSAGE_SCHEMA = (
    f"{POSITION_SCHEMA}, msg_time timestamp_ntz, msg_key binary, msg_value binary"
)
LAKE_SCHEMA = f"{POSITION_SCHEMA}, {TICKET_SCHEMA}, support_team string, last_processed_at timestamp"
DELIVERY_SCHEMA = (
    "delivery_id bigint, feed_id bigint, run_id bigint, ticket_id string, sent_at timestamp_ntz, "
    "outcome string, answered_at timestamp_ntz, error_kind string, partition_no int, "
    "msg_offset bigint"
)
AUDIT_DOCUMENT_SCHEMA = (
    "last_update string, "
    "metrics struct<sent_attempts bigint, confirmed bigint, errors bigint, start_time string>"
)
