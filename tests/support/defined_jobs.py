"""Registry of jobs that have a SQL definition, keyed by the definition's path."""

from hexloom.activity import fees, usage
from hexloom.audits import blocks, decoding, sources
from hexloom.calls import contracts, trees
from hexloom.markets import sandwiches, swaps
from hexloom.networks import payments
from hexloom.parameters import events
from hexloom.plans import builds, layouts, repairs, replays, targets
from hexloom.tokens import balances, bridge, collectibles, transfers

DEFINED_JOBS = {
    "activity/block_fee_split": fees.block_fee_split,
    "activity/chain_activity_daily": usage.chain_activity_daily,
    "activity/rollup_fee_breakdown": fees.rollup_fee_breakdown,
    "activity/sender_retention": usage.sender_retention,
    "activity/transaction_summary": usage.transaction_summary,
    "audits/block_completeness": blocks.block_completeness,
    "audits/block_gaps": blocks.block_gaps,
    "audits/exact_trace_values": sources.exact_trace_values,
    "audits/fork_choice": blocks.fork_choice,
    "audits/merge_key_audit": decoding.merge_key_audit,
    "audits/raw_source_checks": sources.raw_source_checks,
    "audits/selector_collisions": decoding.selector_collisions,
    "audits/unknown_selector_ranking": decoding.unknown_selector_ranking,
    "calls/deployer_lineage": trees.deployer_lineage,
    "calls/native_balance_changes": trees.native_balance_changes,
    "calls/proxy_implementation_history": contracts.proxy_implementation_history,
    "calls/top_gas_contracts_weekly": contracts.top_gas_contracts_weekly,
    "calls/trace_call_tree": trees.trace_call_tree,
    "markets/pool_swap_candles": swaps.pool_swap_candles,
    "markets/pool_swaps": swaps.pool_swaps,
    "markets/sandwich_swaps": sandwiches.sandwich_swaps,
    "markets/transfers_priced_asof": swaps.transfers_priced_asof,
    "networks/fund_tracing": payments.fund_tracing,
    "networks/payment_components": payments.payment_components,
    "parameters/topic_address_index": events.topic_address_index,
    "plans/address_history": layouts.zorder_address_lookup,
    "plans/contract_totals_by_run": targets.running_contract_totals,
    "plans/incrementally_loaded_blocks": replays.decoded_blocks_incremental,
    "plans/rolled_back_rows": repairs.reorg_rollback,
    "plans/sender_history": builds.clustered_sender_lookup,
    "plans/table_backlog": replays.table_backlog,
    "plans/typed_blocks": builds.decoded_blocks_build,
    "plans/typed_blocks_of_further_chains": builds.other_chain_blocks_build,
    "tokens/bridge_deposit_matching": bridge.bridge_deposit_matching,
    "tokens/collectible_owners": collectibles.collectible_owners,
    "tokens/open_allowances": balances.open_allowances,
    "tokens/token_balances": balances.token_balances,
    "tokens/token_supply_daily": balances.token_supply_daily,
    "tokens/token_top_holders": balances.token_top_holders,
    "tokens/token_transfers": transfers.token_transfers,
    "tokens/transfer_call_event_mismatch": transfers.transfer_call_event_mismatch,
}
