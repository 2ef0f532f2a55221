"""Settings shared by the publisher, ingest and monitor."""

from dataclasses import dataclass

# Interval between monitor reports, in seconds.
REPORT_SECONDS = 5


@dataclass(frozen=True)
class Settings:
    """Topic and storage locations for one deployment.

    If ``brokers`` is set, the topic is a Kafka topic. Otherwise it is a directory under
    ``data_dir`` with ``partitions`` partitions per feed.
    """

    data_dir: str = "data_output"
    topic: str = "client_tickets"
    brokers: str | None = None
    partitions: int = 6

    @property
    def topic_path(self) -> str:
        return f"{self.data_dir}/topics/{self.topic}"

    @property
    def deliveries_path(self) -> str:
        return f"{self.data_dir}/deliveries"

    @property
    def audit_path(self) -> str:
        return f"{self.data_dir}/audits"

    @property
    def lake_path(self) -> str:
        return f"{self.data_dir}/tickets_parquet"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.data_dir}/checkpoints"

    @property
    def publisher_checkpoint_path(self) -> str:
        return f"{self.data_dir}/publisher_checkpoint"
