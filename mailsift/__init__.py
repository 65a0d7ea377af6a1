"""Exported mailboxes of package notifications as tables, views and reports."""

import sys

from pyspark import cloudpickle

# Functions of this package that run on executors are sent there whole, so these need no install of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
