"""Connectors that send documents to a single destination from within a Spark task."""

import fcntl
import http.client
import platform
import socket
import ssl
import sys
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from typing import BinaryIO, Protocol

import pyspark
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tickwire import __version__

CONTENT_TYPE = "application/json; charset=utf-8"
_DISCONNECT_ERRORS = (
    BrokenPipeError,
    ConnectionResetError,
    ConnectionAbortedError,
    ssl.SSLEOFError,
)


class Connector(Protocol):
    def send(self, document: str) -> int | None:
        """Deliver one document or raise `OSError`. May return the receiver's status code."""

    def close(self) -> None:
        """Release any open resources."""


class DocumentRejectedError(OSError):
    """The receiver responded but rejected the document."""

    def __init__(self, status: int) -> None:
        super().__init__(f"the receiver answered with status {status}")
        self.status = status


def user_agent(
    sink_version: str = __version__,
    spark: str = pyspark.__version__,
    runtime: str = platform.python_version(),
) -> str:
    return f"Tickwire/{sink_version} Spark/{spark} Python/{runtime}"


@dataclass
class Network:
    """Connection settings and hooks for a task. Timeouts are in seconds; `transfer_timeout` applies once connected."""

    connect_timeout: float = 1.0
    transfer_timeout: float = 30.0
    user_agent: str = user_agent()

    def connect(self, host: str, port: int, secure: bool = False) -> socket.socket:
        sock = socket.create_connection((host, port), self.connect_timeout)
        sock.settimeout(self.transfer_timeout)
        sock.setsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY, 1)
        return (
            ssl.create_default_context().wrap_socket(sock, server_hostname=host)
            if secure
            else sock
        )

    def prepare(self, routed_reports: DataFrame) -> DataFrame:
        """Hook for subclasses to add the columns they need in `announce`."""
        return routed_reports

    def admit(self, report: dict) -> None:
        """Called before a connector is created for a report. Subclasses may raise `OSError` to prevent it."""

    def announce(self, report: dict) -> None:
        """Called with each report's row before its document is sent, so that subclasses can track it."""

    def close(self) -> None:
        """Called when a task has sent all its documents."""


class HttpConnector:
    """POSTs each document in its own request, reusing a keep-alive connection while the receiver allows it."""

    def __init__(
        self,
        network: Network,
        host: str,
        port: int,
        target: str = "/",
        secure: bool = False,
    ) -> None:
        self._network = network
        self._address = (host, port, secure)
        self._target = target
        self._client = http.client.HTTPConnection(host, port)
        self._client.default_port = (
            http.client.HTTPS_PORT if secure else http.client.HTTP_PORT
        )

    def _post(self, document: str) -> http.client.HTTPResponse:
        """POST a document, retrying once on a stale keep-alive connection, which is only detected when reused."""
        headers = {"Content-Type": CONTENT_TYPE, "User-Agent": self._network.user_agent}
        is_reused = self._client.sock is not None
        if not is_reused:
            self._client.sock = self._network.connect(*self._address)
        try:
            self._client.request("POST", self._target, document.encode(), headers)
            return self._client.getresponse()
        except _DISCONNECT_ERRORS:
            if not is_reused:
                raise
        self.close()
        return self._post(document)

    def send(self, document: str) -> int:
        try:
            with self._post(document) as response:
                response.read()
        except (OSError, http.client.HTTPException, UnicodeError) as error:
            self.close()
            raise OSError(f"{type(error).__name__}: {error}") from error
        if not 200 <= response.status <= 299:
            raise DocumentRejectedError(response.status)
        return response.status

    def close(self) -> None:
        self._client.close()


class TcpConnector:
    """Writes each document as one line. Connects lazily, and reconnects on the next send after an error."""

    def __init__(self, network: Network, host: str, port: int) -> None:
        self._network = network
        self._address = (host, port)
        self._link: socket.socket | None = None

    def send(self, document: str) -> None:
        try:
            if self._link is None:
                self._link = self._network.connect(*self._address)
            # The write is unbuffered, so the document is flushed here and any error is attributed to it.
            self._link.sendall(document.encode() + b"\n")
        except (OSError, UnicodeError) as error:
            self.close()
            raise OSError(f"{type(error).__name__}: {error}") from error

    def close(self) -> None:
        sock, self._link = self._link, None
        if sock is not None:
            sock.close()


class StdoutConnector:
    """Writes each document as one line to this process's stdout, or to the given stream.

    Inside a task, Spark forwards stdout to the executor log. Use `ReportSender.print` to print on the driver.
    """

    def __init__(self, stream: BinaryIO | None = None) -> None:
        self._redirect = stream

    def send(self, document: str) -> None:
        output = sys.stdout.buffer if self._redirect is None else self._redirect
        with (
            _lock_output(output)
            if self._redirect is None and TaskContext.get()
            else nullcontext()
        ):
            output.write(document.encode() + b"\n")
            output.flush()

    def close(self) -> None:
        if self._redirect is not None:
            self._redirect.close()


@contextmanager
def _lock_output(output: BinaryIO) -> Iterator[None]:
    """Lock `output` so that long lines from tasks sharing an executor's stdout do not interleave."""
    fcntl.lockf(output, fcntl.LOCK_EX)
    try:
        yield
    finally:
        fcntl.lockf(output, fcntl.LOCK_UN)
