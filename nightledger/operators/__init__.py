"""Dataset-agnostic DataFrame operators.

Missing numbers must be null, not NaN; the readers in ``nightledger.storage`` guarantee this.
"""
