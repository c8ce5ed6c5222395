"""Peer-group risk analytics for card payments, on Spark."""

from peerwatch.plans.entities import MERCHANT, USER
from peerwatch.plans.ledger import Ledger
from peerwatch.plans.review import Review
from peerwatch.session import build_session

__all__ = ["MERCHANT", "USER", "Ledger", "Review", "build_session"]
