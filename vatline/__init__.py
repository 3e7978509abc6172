"""Order workbooks to electronic-invoice lines, as Spark DataFrame jobs."""

from vatline.config import InvoiceConfig

__all__ = ["InvoiceConfig"]
