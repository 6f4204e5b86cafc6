"""Finding and sanitising personal data, in built-in functions alone."""

from pairwell.llm.pii.disclosure import Policy
from pairwell.llm.pii.identifiers import IDENTIFIERS, Identifier
from pairwell.llm.pii.sanitising import sanitise

__all__ = ["IDENTIFIERS", "Identifier", "Policy", "sanitise"]
