"""Dataset configurations for the layered job. Add a similar module to support a new dataset."""

from nightledger.datasets.orders import ORDERS
from nightledger.datasets.sleep import SLEEP

DATASETS = {"sleep": SLEEP, "orders": ORDERS}
