"""Text corpus preprocessing for language model training.

Nothing else in riskweave depends on this package. See `corpus` for shared operator conventions.
"""

from riskweave.shipping import register_module_by_value

# Operator classes are serialized to tasks in full, and their methods also reference shared helpers.
register_module_by_value("riskweave")
