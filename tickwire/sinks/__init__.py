"""Sinks that send report documents over HTTP or TCP, to standard output, or through a custom connector."""
