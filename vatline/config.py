"""Fixed texts, sheet names and layout positions of the electronic invoice."""

from __future__ import annotations

from dataclasses import dataclass, field

from vatline.functions.spreadsheet import MAX_SHEET_ROWS

# Default buyer code written on every invoice line.
DEFAULT_BUYER_CODE = "11204625"


@dataclass(frozen=True)
class InvoiceConfig:
    """Constants of the invoice output and of the order workbooks.

    The texts are those the invoicing system expects, in Vietnamese:
    the gift suffix means "(promotional goods, no charge)", the voucher name
    "discount code and shop voucher", its unit "occurrence", the buyer name
    "sold to consumer" and the payment method "cash / bank transfer".
    """

    buyer_code: str = DEFAULT_BUYER_CODE
    buyer_legal_name: str = "Bán cho người tiêu dùng"
    pay_method: str = "TM/CK"
    pay_status: int = 2
    currency_code: str = "VND"
    receive_receipt: int = 1
    gift_suffix: str = "(Hàng khuyến mãi không thu tiền)"
    voucher_name: str = "Mã giảm giá và shop voucher"
    voucher_unit: str = "Lần"
    # Sheet names of an order workbook: the product-matching sheet holding the
    # order lines and the source sheet holding seller discounts.
    lines_sheet: str = "GHEPSP"
    discounts_sheet: str = "NGUON"
    # First data row of the matching sheet and of the invoice grid (1-based).
    first_data_row: int = 11
    grid_width: int = 40
    # Last row that one sheet can hold; a longer invoice gets no spreadsheet.
    last_sheet_row: int = MAX_SHEET_ROWS
    # 1-based grid column of each invoice field.
    grid_positions: dict = field(
        default_factory=lambda: {
            "item_group": 1,
            "order_group": 2,
            "receive_receipt": 3,
            "buyer_code": 4,
            "buyer_legal_name": 13,
            "pay_method": 19,
            "pay_status": 20,
            "currency_code": 21,
            "selection": 25,
            "item_code": 27,
            "item_name": 28,
            "item_unit": 32,
            "item_quantity": 33,
            "item_price_novat": 34,
            "total_value_novat": 35,
            "tax_percentage": 36,
            "tax_amount": 37,
        }
    )

    @property
    def required_sheets(self) -> tuple[str, str]:
        return (self.lines_sheet, self.discounts_sheet)


# Headers of the source sheet that carry the discount, in output order.
DISCOUNT_HEADERS = {"Order ID": "order_id", "SKU ID": "sku_id", "SKU Seller Discount": "sku_seller_discount"}

# Headers of the catalog sheet that the invoice uses.
CATALOG_HEADERS = {
    "item_code": "item_code",
    "item_name": "item_name",
    "item_unit": "item_unit",
    "tax_ratio": "tax_ratio",
}
