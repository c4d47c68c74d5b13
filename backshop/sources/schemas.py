"""Schema definitions for the input tables."""

IMAGES_TYPE = "array<struct<image_id: string, sort_order: int, is_primary: boolean>>"
REFRESH_TOKENS_TYPE = "array<struct<token_hash: string, expires_at: timestamp, revoked: boolean, created_at: timestamp>>"

SCHEMAS = {
    "products": f"""
        product_id string, name string, description string, price decimal(18,2), category string,
        visible boolean, images {IMAGES_TYPE}, created_at timestamp, updated_at timestamp
    """,
    "image_blobs": """
        image_id string, filename string, content_type string, length bigint, content binary,
        uploaded_at timestamp
    """,
    "accounts": f"""
        user_id string, email string, email_verified boolean, enabled boolean,
        roles array<string>, profile_roles array<string>,
        verification struct<token: string, expires_at: timestamp, confirmed_at: timestamp>,
        refresh_tokens {REFRESH_TOKENS_TYPE}, created_at timestamp, updated_at timestamp
    """,
    "shop_orders": """
        order_id string, user_id string, product_id string, quantity int, status string,
        created_at timestamp, updated_at timestamp
    """,
    "reservations": """
        order_id string, product_id string, quantity int, status string,
        created_at timestamp, updated_at timestamp
    """,
    "inventory_items": """
        product_id string, quantity int, reserved int, version bigint,
        created_at timestamp, updated_at timestamp
    """,
    "notifications": """
        reference_id string, type string, status string, recipient_email string,
        failure_reason string, sent_at timestamp
    """,
    "topic_events": """
        seq bigint, topic string, ts timestamp, order_id string, user_id string, product_id string,
        quantity int, success boolean, reason string, status string, email string,
        roles array<string>, verification_token string
    """,
    "service_calls": """
        seq bigint, op string, ts timestamp, caller_id string, caller_roles array<string>,
        order_id string, product_id string, quantity int, check_unavailable boolean,
        name string, description string, price decimal(18,2), category string, visible boolean,
        image_id string, phrase string, min_price decimal(18,2), max_price decimal(18,2),
        page int, page_size int, user_id string, email string, password_length int,
        password_ok boolean, token string, new_token string, role string,
        reference_id string, mail_type string, error string
    """,
    "gateway_requests": """
        request_id bigint, ts timestamp, method string, path string, ip string, user_id string,
        roles_header string, claims_json string, trace_id string, duration_ms int
    """,
    "log_lines": "ts timestamp, application string, host string, level string, line string",
    "metric_samples": """
        metric string, application string, instance string, labels string, ts timestamp, value double
    """,
    "text_searches": """
        search_id bigint, ts timestamp, caller_roles array<string>, category string, phrase string,
        min_price decimal(18,2), max_price decimal(18,2), page int, page_size int
    """,
}
