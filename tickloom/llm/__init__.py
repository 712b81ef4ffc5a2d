"""Operators that turn a web crawl into training data for language models.

Nothing else in the library depends on this package.
"""

from tickloom.session import register_module_by_value

register_module_by_value(__name__)
