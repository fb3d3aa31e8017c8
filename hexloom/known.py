"""Well-known on-chain addresses, selectors and signatures. Jobs use them as overridable defaults."""

EXCHANGE_WALLET = "0x3836e72907ea2bf93da2910836381cf481cb3a4f"
QUOTE_TOKEN = "0x557855a9fc792b01be5e56555e8ae71264e2c771"
ROUTER = "0xdf00cf3f6c1dd9bf78f63acd135ccba3934a26dc"

ERROR_SELECTOR = "0x63739d5c"
MULTICALL_SELECTOR = "0x20f5e7fb"
TRANSFER_SELECTOR = "0x3b88ef57"

MULTICALL_METHOD = "multicall(bytes[])"

APPROVAL_EVENT = "Approval(address,address,uint256)"
DEPOSIT_EVENT = "DepositSent(address,address,uint256)"
POOL_CREATED_EVENT = "PoolCreated(address,address,address)"
SWAP_EVENT = "Swap(address,address,int256,int256)"
TRANSFER_BATCH_EVENT = "TransferBatch(address,address,address,uint256[],uint256[])"
TRANSFER_EVENT = "Transfer(address,address,uint256)"
