from tests.replay.common import blank, calls, get_complete_records, interleave_by_seq

FIELDS = ("name", "description", "price", "category")
CATALOG_OPS = (
    "create_product",
    "patch_product",
    "publish_product",
    "hide_product",
    "delete_product",
)


class _Catalog(dict):
    def __init__(self, tables):
        super().__init__({row.product_id: dict(vars(row)) for row in tables.products})

    def apply(self, call):
        product = self.get(call.product_id)
        fields = {name: getattr(call, name) for name in FIELDS}
        is_valid = len(call.name or "") <= 255 and len(call.description or "") <= 2000
        is_valid = is_valid and (call.price is None or call.price > 0)
        if call.op == "create_product":
            has_required = (
                None not in (call.product_id, call.price)
                and not blank(call.name)
                and not blank(call.category)
            )
            if is_valid and has_required and not product:
                timestamps = {"created_at": call.ts, "updated_at": call.ts}
                self[call.product_id] = (
                    fields | timestamps | {"visible": bool(call.visible), "images": []}
                )
        elif not product:
            return
        elif call.op == "delete_product":
            del self[call.product_id]
        elif call.op != "patch_product":
            product.update(visible=call.op == "publish_product", updated_at=call.ts)
        elif is_valid:
            product.update(
                {name: value for name, value in fields.items() if value is not None},
                updated_at=call.ts,
            )


def catalog_maintenance(tables):
    catalog = _Catalog(tables)
    for call in calls(tables, *CATALOG_OPS):
        catalog.apply(call)
    for product_id, product in catalog.items():
        values = [product[name] for name in (*FIELDS, "visible")]
        yield product_id, *values, len(product["images"] or ()), product[
            "created_at"
        ], product["updated_at"]


def gallery_maintenance(tables):
    valid_image_ids = {
        blob.image_id
        for blob in tables.image_blobs
        if 1 <= blob.length <= 5242880
        and blob.content_type in ("image/jpeg", "image/png", "image/webp")
    }
    galleries = {
        row.product_id: [
            list(entry.values()) if entry else [None] * 3 for entry in row.images or ()
        ]
        for row in tables.products
    }
    for call in calls(tables, "add_image", "remove_image"):
        gallery = galleries.get(call.product_id)
        if gallery is None or call.image_id is None:
            continue
        in_gallery = any(entry[0] == call.image_id for entry in gallery)
        if (
            call.op == "add_image"
            and not in_gallery
            and call.image_id in valid_image_ids
        ):
            gallery.append([call.image_id, len(gallery), not gallery])
        elif call.op == "remove_image" and in_gallery:
            remaining = [entry for entry in gallery if entry[0] != call.image_id]
            gallery[:] = [
                [image_id, index, is_primary]
                for index, (image_id, _, is_primary) in enumerate(remaining)
            ]
            if gallery and not any(entry[2] for entry in gallery):
                gallery[0][2] = True
    for product_id, gallery in galleries.items():
        for position, (image_id, sort_order, is_primary) in enumerate(gallery):
            yield product_id, position, image_id, sort_order, bool(is_primary)


def delete_products(tables):
    catalog = {row.product_id: row.images or [] for row in tables.products}
    blob_sizes = {blob.image_id: blob.length for blob in tables.image_blobs}
    for call in calls(tables, "delete_product"):
        outcome = "DELETED" if call.product_id in catalog else "NOT_FOUND"
        image_ids = {
            entry["image_id"] for entry in catalog.pop(call.product_id, []) if entry
        }
        deleted_sizes = [
            blob_sizes.pop(image_id) for image_id in image_ids & blob_sizes.keys()
        ]
        yield call.seq, call.product_id, outcome, len(deleted_sizes), sum(deleted_sizes)


def order_valuation(tables):
    catalog = _Catalog(tables)
    seen_order_ids = {row.order_id for row in tables.shop_orders}
    seen_product_ids = set(catalog)
    for source, row in interleave_by_seq(
        get_complete_records(tables, "order.created"), calls(tables, *CATALOG_OPS)
    ):
        if source != "order.created":
            catalog.apply(row)
            seen_product_ids |= catalog.keys() & {row.product_id}
        elif row.quantity > 0 and row.order_id not in seen_order_ids:
            seen_order_ids.add(row.order_id)
            product = catalog.get(row.product_id, {})
            conditions = {
                "VISIBLE": product.get("visible"),
                "HIDDEN": product,
                "DELETED": row.product_id in seen_product_ids,
            }
            listing_status = next(filter(conditions.get, conditions), "UNKNOWN")
            price = product.get("price")
            amount = None if price is None else price * row.quantity
            yield row.order_id, row.seq, row.product_id, row.quantity, listing_status, product.get(
                "category"
            ), price, amount
