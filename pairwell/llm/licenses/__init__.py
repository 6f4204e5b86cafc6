"""Licence detection using a generalised suffix automaton over the words of licence templates."""

from pairwell.llm.licenses.scan import scan_licenses
from pairwell.llm.licenses.templates import NAMES, NOTICES, Template

__all__ = ["NAMES", "NOTICES", "Template", "scan_licenses"]
