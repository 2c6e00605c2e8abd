"""Tests for connectors and report delivery, using fake sockets. No test opens a port."""

import io
import os
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tests.support.brute_force import parse_strict_json
from tests.support.rows import at, document, create_df
from tickwire.plans.sending import attempt_log, redeliver, resume_delivery
from tickwire.sinks.connectors import (
    HttpConnector,
    Network,
    DocumentRejectedError,
    StdoutConnector,
    TcpConnector,
)
from tickwire.sinks.delivery import ReportSender, route_reports
from tickwire.sinks.recording import dry_run
from tickwire.sinks.search_bulk import read_bulk_files, write_bulk_files

OK = b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nok"


class ScriptedSocket:
    """A fake socket that reads responses from a shared queue. Data containing "break" raises BrokenPipeError."""

    def __init__(self, responses: list[bytes]) -> None:
        self.answers = responses
        self.sent = b""
        self.closed = False

    def sendall(self, data: bytes) -> None:
        if b"break" in data:
            raise BrokenPipeError("gone")
        self.sent += data

    def makefile(self, mode: str) -> io.BytesIO:
        return io.BytesIO(self.answers.pop(0))

    def close(self) -> None:
        self.closed = True


class ScriptedNetwork(Network):
    def __init__(self, *responses: bytes) -> None:
        super().__init__()
        self.answers, self.sockets = list(responses), []

    def connect(self, host: str, port: int, secure: bool = False) -> ScriptedSocket:
        self.sockets.append(ScriptedSocket(self.answers))
        return self.sockets[-1]


def outbox(spark, count: int):
    emitter = {"app_id": "a", "executor_id": "1"}
    rows = [
        {"report_id": n, **emitter, "report_ts": at(n), "json": f'{{"n":{n}}}'}
        for n in range(count)
    ]
    return create_df(spark, "outbox", rows)


def test_http_posts_each_document_on_persistent_connection():
    network = ScriptedNetwork(OK, OK)
    connector = HttpConnector(network, "web.test", 443, "/PATH", secure=True)
    assert network.sockets == []
    assert [connector.send(payload) for payload in ("hello world", "grüße")] == [
        200,
        200,
    ]
    connector.close()

    (sock,) = network.sockets
    first, second = re.split("(?=POST )", sock.sent.decode())[1:]
    assert first.startswith(
        "POST /PATH HTTP/1.1\r\nHost: web.test\r\n"
    ) and first.endswith("\r\n\r\nhello world")
    assert "Content-Type: application/json; charset=utf-8\r\n" in first
    assert re.search(r"User-Agent: Tickwire/\S+ Spark/\S+ Python/\S+\r\n", first)
    assert "Content-Length: 7\r\n" in second and second.endswith("grüße")
    assert sock.closed


def test_http_recovers_from_rejections_and_errors():
    close_response = b"HTTP/1.1 204 No Content\r\nConnection: close\r\n\r\n"
    network = ScriptedNetwork(
        b"HTTP/1.1 302 Found\r\nContent-Length: 0\r\n\r\n",
        b"not http\r\n",
        close_response,
        OK,
    )
    connector = HttpConnector(network, "web.test", 80)
    with pytest.raises(DocumentRejectedError, match="302"):
        connector.send("redirected")
    for payload in ("garbled answer", "break"):
        with pytest.raises(OSError):
            connector.send(payload)
    assert [connector.send("a"), connector.send("b")] == [204, 200]
    assert [sock.closed for sock in network.sockets] == [True, True, True, False]


def test_http_retries_once_on_stale_connection():
    network = ScriptedNetwork(OK, b"", OK, b"", OK, b"", b"")
    connector = HttpConnector(network, "web.test", 80)
    assert [connector.send(payload) for payload in "abc"] == [200] * 3
    with pytest.raises(OSError, match="RemoteDisconnected"):
        connector.send("a new connection is not tried twice")
    assert len(network.sockets) == 4


def test_non_ascii_target_is_percent_encoded_only_on_the_wire(spark):
    sender, network = dry_run(spark)
    sender.deliver(route_reports(outbox(spark, 1), "http://web.test/métrique"))
    assert network.requests().select("target", "encoded_target").first() == (
        "/métrique",
        "/m%C3%A9trique",
    )


def test_connector_open_failure_produces_dead_letters(spark, tmp_path):
    def failing_connector_factory() -> None:
        raise PermissionError("no access")

    sender = ReportSender(spark, str(tmp_path))
    sender.deliver_through(outbox(spark, 3), failing_connector_factory)
    failures = sender.dead_letters.read().collect()
    assert len(failures) == 3 and all(
        row.reason == "open_failed" and "no access" in row.error for row in failures
    )


def test_bulk_files_respect_size_limit_and_overwrite_existing_timestamp(
    spark, tmp_path
):
    bodies = [document({"n": n}) for n in range(9)] + [document({"long": "x" * 999})]
    bodies.append('\n{ "@timestamp" : null ,\n' + document({"@timestamp": 10**40})[1:])
    rows = [
        {"app_id": "a", "executor_id": "1", "report_ts": at(n), "body": body}
        for n, body in enumerate(bodies)
    ]
    reports_df = create_df(
        spark,
        "app_id string, executor_id string, report_ts timestamp, body string",
        rows,
    )
    for _ in range(2):
        write_bulk_files(reports_df, str(tmp_path), "jobs", max_bytes=1_000)
    files = [
        file.read_bytes()
        for file in (tmp_path / "index=jobs-2024.12.28").glob("part-*")
    ]
    assert len(files) < 7 and all(
        len(file) <= 1_000 or file.count(b"\n") == 2 for file in files
    )
    entries = read_bulk_files(spark, str(tmp_path)).orderBy("timestamp_text").collect()
    timestamps = [
        {"@timestamp": f"2024-12-28T00:00:{n:02}.000Z"} for n in range(len(bodies))
    ]
    assert [parse_strict_json(row.json) for row in entries] == [
        parse_strict_json(body) | ts for body, ts in zip(bodies, timestamps)
    ]


def test_tcp_reuses_socket_and_reconnects_after_error():
    network = ScriptedNetwork()
    connector = TcpConnector(network, "relay.test", 9)
    assert network.sockets == []
    connector.send("a")
    connector.send("é")
    with pytest.raises(OSError, match="gone"):
        connector.send("break")
    connector.send("b")
    connector.close()
    assert [(sock.sent, sock.closed) for sock in network.sockets] == [
        ("a\né\n".encode(), True),
        (b"b\n", True),
    ]


def test_stdout_connector_writes_to_stdout(capfdbinary):
    connector = StdoutConnector()
    connector.send('{"é":1}')
    connector.close()
    assert capfdbinary.readouterr().out == '{"é":1}\n'.encode()


def test_route_reports_rejects_invalid_url(spark):
    with pytest.raises(ValueError, match="cannot send to 'tcp://relay.test'"):
        route_reports(outbox(spark, 1), "tcp://relay.test")


def test_outage_fails_only_affected_reports_and_batch_replay_is_idempotent(spark):
    url = "tcp://relay.test:9"
    sender, network = dry_run(
        spark,
        create_df(
            spark, "outages", [{"url": url, "starts_at": at(3), "ends_at": at(5)}]
        ),
    )
    routed_df = route_reports(outbox(spark, 60), url)
    for _ in range(2):
        deliveries_df = sender.deliver(routed_df, batch=0)
        assert dict(deliveries_df.groupBy("outcome").count().collect()) == {
            "sent": 58,
            "failed": 2,
        }
    assert sorted(row.json for row in sender.dead_letters.read().collect()) == [
        '{"n":3}',
        '{"n":4}',
    ]
    line_count, connection_count = (
        network.lines().agg(F.count("*"), count_distinct("connection")).first()
    )
    assert line_count == 58 and 2 <= connection_count <= 5


def test_resume_delivery_retries_failed_reports(spark, tmp_path):
    url = "http://web.test"
    log = attempt_log(spark, str(tmp_path))
    failing_sender, _ = dry_run(
        spark, create_df(spark, "outages", [{"url": url, "starts_at": at(2)}])
    )
    healthy_sender, network = dry_run(spark)
    resume_delivery(outbox(spark, 4), url, log, failing_sender)
    retried = resume_delivery(outbox(spark, 4), url, log, healthy_sender).collect()
    assert sorted((row.report_id, row.earlier_attempts) for row in retried) == [
        (2, 1),
        (3, 1),
    ]
    assert all("is down" in row.last_error for row in retried)
    assert resume_delivery(outbox(spark, 4), url, log, healthy_sender).isEmpty()
    assert network.requests().count() == 2
    assert log.read().select("attempt_id").distinct().count() == 6


def test_custom_connectors_are_closed_and_errors_recorded(spark, tmp_path):
    event_log = tmp_path / "journal"

    class FailingConnector:
        def __init__(self) -> None:
            self.note("open")

        def note(self, event: str) -> None:
            with event_log.open("a") as file:
                file.write(f"{event}\n")

        def send(self, document: str) -> None:
            if document == '{"n":1}':
                raise TimeoutError

        def close(self) -> None:
            self.note("close")

    sender = ReportSender(spark, str(tmp_path / "out"))
    assert sender.deliver_through(outbox(spark, 3), None).isEmpty()
    assert not (tmp_path / "out").exists()
    assert (
        sender.deliver_through(
            outbox(spark, 3).repartition(7), FailingConnector
        ).count()
        == 3
    )
    assert [
        (row.report_id, row.error) for row in sender.dead_letters.read().collect()
    ] == [(1, "TimeoutError")]
    events = event_log.read_text().split()
    assert 1 <= events.count("open") == events.count("close") <= 3
